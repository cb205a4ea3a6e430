"""Structured Streaming jobs that consume the feed. Each stores its checkpoint and tables in one directory."""
