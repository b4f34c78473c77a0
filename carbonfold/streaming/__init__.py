"""Structured Streaming versions of the loads and of the page coverage report."""
