"""File ingestion from the landing area into the raw layer, and load monitoring."""
