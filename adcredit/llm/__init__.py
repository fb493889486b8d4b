"""Preparation of text for language-model training: deduplication, quality, mixing, packing, token files."""
