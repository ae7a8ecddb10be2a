"""Structured Streaming jobs. State is stored in tables, so late readings are never dropped."""
