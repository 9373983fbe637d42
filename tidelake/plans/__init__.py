"""Pipeline entry points for schedulers: setup, refreshes, catch-up and maintenance."""
