"""Table schemas and readers, raw report parsing and ingestion, and the CSV sink."""
