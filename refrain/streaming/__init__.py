"""Structured Streaming versions of the catalogue jobs."""
