"""Operators for preparing language-model training data: scoring, deduplication, mixing, packing and token output."""
