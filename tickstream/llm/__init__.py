"""Operators that prepare large text collections for training language models:
sharding, packing, tokenization, deduplication, scoring, secret scans, chat
formatting and language identification. ``jobs`` applies them to tables."""
