"""Structured Streaming versions of the recurring stock jobs."""
