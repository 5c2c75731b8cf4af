"""Models trained on the archive: salaries, roles, job profiles, skill adoption and hiring volume."""
