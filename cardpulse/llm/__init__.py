"""Preparation of text corpora for training language models: filtering, deduplication, scanning, tokenizing, packing."""
