"""Collect, clean and analyse job postings at scale with PySpark."""

__version__ = "0.1.0"
