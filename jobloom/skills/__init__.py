"""Skill analyses: growth, spelling variants and the co-occurrence network."""
