"""Corpus preparation for language-model training: search, filtering, deduplication, packing, archives."""
