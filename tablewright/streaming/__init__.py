"""Structured Streaming versions of the feed and order loads."""
