"""Structured Streaming versions of the collection, extraction, screening and outcome jobs."""
