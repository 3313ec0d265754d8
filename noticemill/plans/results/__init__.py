"""The daily result table, its CSV export and its enrichment columns."""
