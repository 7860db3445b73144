"""Structured Streaming jobs: package arrival notices and continuous package ingest."""
