"""Incremental (Structured Streaming) versions of the archive jobs."""
