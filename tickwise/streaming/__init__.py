"""Structured Streaming forms of the batch operators over arriving landed files."""
