"""Structured Streaming jobs that keep running tables current as rows arrive."""
