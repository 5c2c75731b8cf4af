"""Maintenance of the archive: the postings table, keyed by ``job_id``, and its skills table."""
