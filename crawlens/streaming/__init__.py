"""Structured Streaming versions of the index and relevance jobs, for index and archive
files that keep arriving."""
