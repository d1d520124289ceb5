"""Structured Streaming upkeep of the panels as raw rows arrive."""
