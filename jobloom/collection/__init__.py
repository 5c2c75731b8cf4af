"""Ingest postings from job cards on stored listing pages and from CSV files delivered by other collectors."""
