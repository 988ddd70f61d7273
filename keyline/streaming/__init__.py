"""Structured Streaming versions of the text jobs: running counts and appends that survive restarts."""
