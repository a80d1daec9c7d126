"""Data ingestion and export: declared source schemas, raw price lists, JSON responses and CSV."""
