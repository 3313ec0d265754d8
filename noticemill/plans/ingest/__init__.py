"""Ingest events from the source database into the landing table."""
