"""Structured Streaming forms of the chat merges."""
