"""Readers and writers: input tables, date partitions, landing text, CSV, JDBC and persisted state."""
