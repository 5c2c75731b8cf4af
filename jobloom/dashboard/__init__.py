"""Precomputed dashboard data, so that the browser never has to load the underlying postings."""
