"""Structured Streaming ingest of claim deliveries."""
