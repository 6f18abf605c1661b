"""Consume-once drop folders as Structured Streaming file sources."""
