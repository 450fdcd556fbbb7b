"""Preparation of training text: tokens, duplicates, leaks, toxicity, pages and shards."""
