"""Structured Streaming jobs that keep the warehouse and mart current."""
