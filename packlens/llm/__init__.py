"""Operators for preparing language-model training data: counting, mixing, deduplication, search and packing."""
