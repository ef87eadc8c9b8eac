"""Structured Streaming plans and exactly-once keyed tables for incremental jobs."""
