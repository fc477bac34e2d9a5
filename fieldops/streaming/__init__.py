"""Structured Streaming jobs that keep the stored tables and their reports current."""
