"""Structured Streaming jobs that keep tables current as lines arrive."""
