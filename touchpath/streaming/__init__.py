"""Structured Streaming jobs that keep tables correct regardless of how late events arrive."""
