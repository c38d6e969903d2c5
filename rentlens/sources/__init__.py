"""Readers of stored tables, the rule lexicon and the page extractors."""
