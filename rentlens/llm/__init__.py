"""Preparing text corpora for training language models: dedup, cleaning, scoring, tokens, packing."""
