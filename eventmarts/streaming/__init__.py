"""Structured Streaming: landing broker records and keeping layers current."""
