"""Preparing text corpora for training language models: formatting, filtering, deduplicating,
tokenizing and packing documents, and exact vector search."""
