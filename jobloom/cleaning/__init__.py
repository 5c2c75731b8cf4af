"""Cleaning steps that transform raw postings into the analysis table.

Each step takes and returns a DataFrame, so steps can be chained with ``DataFrame.transform``. A step is a no-op if
its optional input column is missing, and unknown columns pass through unchanged.
"""
