"""The market studies stated independently in DuckDB SQL. The tests compare the two."""

from jobloom.cleaning.sql import NORMALIZE_STRINGS

COMPANY_HIRING_PROFILE = """
WITH roles AS (
    SELECT company, first(role_category ORDER BY n DESC, role_category) AS top_role
    FROM (SELECT company, role_category, count(*) AS n FROM archive_postings GROUP BY ALL) GROUP BY company),
asked AS (
    SELECT company, list(skill ORDER BY n DESC, skill)[:3] AS names
    FROM (SELECT company, skill, count(*) AS n FROM archive_postings JOIN archive_skills USING (job_id) GROUP BY ALL)
    GROUP BY company)
SELECT company, count(*) AS postings, count(DISTINCT location) AS locations, min(date_posted) AS first_posted,
       max(date_posted) AS last_posted, top_role, coalesce(names, []) AS top_skills,
       avg(salary_midpoint / role_median) AS pay_index
FROM (SELECT *, median(salary_midpoint) OVER (PARTITION BY role_category) AS role_median FROM archive_postings)
JOIN roles USING (company) LEFT JOIN asked USING (company) GROUP BY company, top_role, names
"""

RETURN_TO_OFFICE_SHIFTS = """
SELECT company, r AS recent_postings, o AS older_postings, rr / r AS recent_remote_share,
       ro / o AS older_remote_share, r >= 10 AND o >= 10 AND ro > 0 AND 2 * rr * o <= ro * r AS pulled_back
FROM (SELECT company, count(*) FILTER (days_since_posted <= 90) AS r, count(*) - r AS o,
             count(*) FILTER (days_since_posted <= 90 AND remote_type = 'Remote') AS rr,
             count(*) FILTER (remote_type = 'Remote') - rr AS ro
      FROM archive_postings WHERE remote_type IS NOT NULL GROUP BY company)
WHERE r > 0 AND o > 0
"""

COMPANY_HIRING_SURGES = """
WITH weeks AS (
    SELECT company, date_trunc('week', date_posted)::DATE AS week_start, count(*) AS postings
    FROM archive_postings GROUP BY ALL)
SELECT w.company, w.week_start, w.postings, coalesce(sum(earlier.postings), 0) / 4 AS baseline,
       w.postings / nullif(baseline, 0) AS surge_ratio
FROM weeks AS w LEFT JOIN weeks AS earlier
  ON earlier.company = w.company AND w.week_start - earlier.week_start BETWEEN 7 AND 28
WHERE w.week_start >= (SELECT min(week_start) + 28 FROM weeks)
GROUP BY 1, 2, 3 HAVING w.postings >= 3 AND w.postings >= 2 * baseline
"""

LIKE_FOR_LIKE_REMOTE_GAP = """
WITH groups AS (
    SELECT role_category, location IS NOT NULL AS is_cell,
           count(*) FILTER (remote_type = 'Remote') AS away, count(*) FILTER (remote_type = 'On-site') AS office,
           median(salary_midpoint) FILTER (remote_type = 'Remote')
               / median(salary_midpoint) FILTER (remote_type = 'On-site') AS ratio
    FROM archive_postings
    WHERE salary_midpoint IS NOT NULL AND seniority IS NOT NULL AND company_tier IS NOT NULL AND location IS NOT NULL
    GROUP BY GROUPING SETS ((role_category, seniority, company_tier, location), (role_category)))
SELECT role_category, count(*) FILTER (is_cell) AS cells, (sum(away) FILTER (is_cell))::BIGINT AS remote_postings,
       (sum(office) FILTER (is_cell))::BIGINT AS onsite_postings,
       sum(ratio * away) FILTER (is_cell) / remote_postings AS pay_ratio, max(ratio) FILTER (NOT is_cell) AS plain_ratio
FROM groups WHERE ratio IS NOT NULL GROUP BY role_category HAVING cells > 0
"""

SALARY_TRANSPARENCY_TREND = """
WITH months AS (
    SELECT location, date_trunc('month', date_posted) AS start, count(*) AS postings, count(width) AS disclosed,
           disclosed / postings AS disclosed_share, median(width) AS median_width
    FROM (SELECT *, if(isfinite(salary_max) AND salary_min > 0 AND salary_min <= salary_max,
                       salary_max - salary_min, NULL) AS width FROM archive_postings)
    WHERE location IS NOT NULL GROUP BY 1, 2)
SELECT m.location, strftime(m.start, '%Y-%m') AS month, m.postings, m.disclosed, m.disclosed_share, m.median_width,
       earlier.disclosed_share AS previous_share
FROM months AS m LEFT JOIN months AS earlier
  ON earlier.location = m.location AND earlier.start + INTERVAL 1 MONTH = m.start
"""

REPOST_CHAINS = """
WITH gaps AS (
    SELECT *, [lower(title), lower(company), lower(location)] AS vacancy,
           date_posted - lag(date_posted) OVER (PARTITION BY vacancy ORDER BY date_posted, job_id) AS gap
    FROM archive_postings),
chained AS (
    SELECT *, row_number() OVER w AS n, count(*) FILTER (gap > 30) OVER w AS chain
    FROM gaps WINDOW w AS (PARTITION BY vacancy ORDER BY date_posted, job_id))
SELECT first(job_id ORDER BY n) AS first_job_id, first(title ORDER BY n) AS title,
       first(company ORDER BY n) AS company, first(location ORDER BY n) AS location, count(*) AS postings,
       min(date_posted) AS first_posted, max(date_posted) AS last_posted,
       if(count(salary_midpoint) > 1, arg_max(salary_midpoint, n) - arg_min(salary_midpoint, n), NULL) AS salary_change
FROM chained GROUP BY vacancy, chain HAVING postings > 1
"""

OPEN_POSTINGS_DAILY = f"""
WITH jobs AS (
    SELECT arg_min(role_category, seq) AS role_category, min(scraped_at)::DATE AS opens, max(scraped_at)::DATE AS closes
    FROM ({NORMALIZE_STRINGS}) JOIN (SELECT seq, scraped_at FROM raw_postings) USING (seq)
    WHERE job_id IS NOT NULL AND role_category IS NOT NULL AND scraped_at IS NOT NULL GROUP BY job_id)
SELECT role_category, day, count(*) AS open_jobs, count(*) FILTER (day = opens) AS first_seen_jobs,
       count(*) FILTER (day = closes) AS last_seen_jobs
FROM (SELECT *, opens + unnest(range(closes - opens + 1))::INT AS day FROM jobs) GROUP BY role_category, day
"""
