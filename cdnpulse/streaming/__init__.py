"""Structured Streaming jobs that keep the outputs current as files land."""
