"""Structured Streaming jobs: request scoring, de-duplication, monitoring and landing ingestion."""
