"""Data sources: schema definitions and readers for table extracts and landing files."""
