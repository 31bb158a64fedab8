"""Structured Streaming versions of the reports, checks and intake load."""
