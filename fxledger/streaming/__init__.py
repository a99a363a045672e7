"""Structured Streaming ingestion of rate documents."""
