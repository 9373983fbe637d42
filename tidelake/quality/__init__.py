"""Data quality: pre-publish tests, diagnostic checks, profiling and reconciliation."""
