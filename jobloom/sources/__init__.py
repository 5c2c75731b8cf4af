"""Readers and writers for Parquet tables, CSV datasets, JSON documents and the shared scratch directory."""
