"""Structured Streaming job execution, feed ingestion and stateful operators."""
