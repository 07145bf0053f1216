"""Incremental versions of the build: Structured Streaming over landing folders."""
