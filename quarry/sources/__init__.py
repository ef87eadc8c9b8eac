"""Declared schemas, readers and writers, and parsers that quarantine malformed input."""
