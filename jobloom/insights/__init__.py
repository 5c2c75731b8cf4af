"""The twelve hiring-market insight queries, their headline facts and the JSON report.

The queries read the cleaned postings and the skills table. Rows with a null grouping key are excluded from a
breakdown, and ranking ties are broken in code-point order.
"""
