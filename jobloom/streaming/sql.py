"""DuckDB batch queries that define the expected final output of the streaming jobs. Tests compare against them."""

from jobloom.cleaning.sql import (
    CLEAN_SALARIES,
    DEDUPLICATE_POSTINGS,
    EXPLODE_SKILLS,
    PARSE_SKILLS,
    STANDARDIZE_POSTINGS,
    VALIDATE_POSTINGS,
)
from jobloom.matching.sql import LISTING_KEY_EXPR

STREAM_DEDUP_POSTINGS = f"""
SELECT seq, job_id, title, company, location, date_posted, source, scraped_at FROM ({DEDUPLICATE_POSTINGS})
"""

STREAM_CLEAN_POSTINGS = f"""
SELECT seq, if(is_valid, 'accepted', 'quarantine') AS destination, reasons, job_id, title, company, role_category,
       remote_type, date_posted, pay.salary_midpoint, salary_band, skills_clean
FROM ({VALIDATE_POSTINGS}) JOIN ({STANDARDIZE_POSTINGS}) USING (seq) JOIN ({CLEAN_SALARIES}) AS pay USING (seq)
JOIN ({PARSE_SKILLS}) USING (seq)
"""

STREAM_LATEST_POSTINGS = """
SELECT job_id, seq, scraped_at, title, company, remote_type, salary_midpoint, date_posted,
       min(scraped_at) OVER job AS first_scraped_at, count(*) OVER job AS sightings
FROM raw_postings WHERE job_id IS NOT NULL AND scraped_at IS NOT NULL
WINDOW job AS (PARTITION BY job_id) QUALIFY row_number() OVER (job ORDER BY scraped_at DESC, seq DESC) = 1
"""

STREAM_HIRING_VELOCITY = """
SELECT date_trunc('week', date_posted)::DATE AS week_start, role_category, count(*) AS postings,
       count(*) FILTER (remote_type = 'Remote') AS remote_postings, avg(salary_midpoint) AS mean_salary
FROM archive_postings GROUP BY ALL
"""

STREAM_SKILL_DEMAND = f"""
SELECT window_start, skill, count(*) AS sightings
FROM (SELECT seq, scraped_at::DATE - unnest(range(7))::INT AS window_start FROM raw_postings)
JOIN ({EXPLODE_SKILLS}) USING (seq) WHERE window_start IS NOT NULL GROUP BY ALL
"""

STREAM_SALARY_ALERTS = f"""
SELECT seq, job_id, role_category, seniority, salary_midpoint, benchmark,
       if(salary_midpoint > benchmark, 'high', 'low') AS direction
FROM (SELECT seq, job_id, role_category, seniority FROM ({STANDARDIZE_POSTINGS})) JOIN ({CLEAN_SALARIES}) USING (seq)
JOIN (SELECT role_category, seniority, median(salary_midpoint) AS benchmark FROM archive_postings
      GROUP BY ALL HAVING count(salary_midpoint) >= 10) USING (role_category, seniority)
WHERE salary_midpoint > 1.5 * benchmark OR salary_midpoint < 0.5 * benchmark
"""

STREAM_CARD_MATCHES = f"""
SELECT DISTINCT c.job_id AS card_job_id, c.scraped_at AS card_scraped_at, p.seq AS posting_seq,
       p.job_id AS posting_job_id, p.scraped_at AS posting_scraped_at
FROM (SELECT *, {LISTING_KEY_EXPR} AS listing FROM scraped_cards) AS c
JOIN (SELECT *, {LISTING_KEY_EXPR} AS listing FROM raw_postings) AS p USING (listing)
WHERE c.scraped_at BETWEEN p.scraped_at - INTERVAL 24 HOUR AND p.scraped_at + INTERVAL 24 HOUR
"""

STREAM_LISTING_SESSIONS = """
WITH gaps AS (
    SELECT *, scraped_at > lag(scraped_at) OVER (PARTITION BY title, company, location ORDER BY scraped_at)
                           + INTERVAL 72 HOUR AS returned
    FROM (SELECT DISTINCT * FROM scraped_cards)),
numbered AS (
    SELECT *, count(*) FILTER (returned) OVER (PARTITION BY title, company, location ORDER BY scraped_at) AS session
    FROM gaps)
SELECT title, company, location, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
       count(*) AS sightings, count(DISTINCT source) AS sources
FROM numbered GROUP BY title, company, location, session
"""
