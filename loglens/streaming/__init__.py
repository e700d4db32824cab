"""Structured Streaming ingest of landed log files and typed record feeds."""

__all__ = [
]
