"""Preparing text corpora for language-model training: quality, deduplication, mixing, packing."""
