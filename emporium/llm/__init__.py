"""Preparing text for language-model training: deduplication, filtering, mixing, packing and search."""
