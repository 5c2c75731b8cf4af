"""Structured Streaming jobs that incrementally update tables as Parquet files arrive in an inbox folder.

Postings can arrive arbitrarily late, so the jobs use no watermarks and never drop late rows.
"""
