"""Operators for preparing language-model training data: filtering, deduplication, packing, tokens."""
