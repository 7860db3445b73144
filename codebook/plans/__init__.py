"""End-to-end plans: staged conversions and package ingest."""
