"""Preparation of text corpora for training language models: filters, deduplication, sharding and packing."""
