"""The archive queries stated independently in DuckDB SQL. The tests compare the two."""

from jobloom.cleaning.sql import (
    CLEAN_POSTINGS,
    CLEAN_SALARIES,
    RETENTION_CUTOFF,
    STANDARDIZE_POSTINGS,
)

_SKILL_ROW_COUNT = "(SELECT count(*) FROM archive_skills WHERE archive_skills.job_id = archive_postings.job_id)"

UPSERT_ARCHIVE = f"""
WITH incoming AS (
    SELECT * FROM ({CLEAN_POSTINGS}) WHERE job_id IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY job_id))
SELECT *, 'kept' AS action, {_SKILL_ROW_COUNT} AS skill_rows
FROM archive_postings WHERE job_id NOT IN (SELECT job_id FROM incoming)
UNION ALL
SELECT job_id, title, role_category, seniority, company, company_tier, industry, location, remote_type, is_remote,
       salary_min, salary_max, salary_midpoint, num_skills_required, yoe_min, yoe_max, education_required,
       visa_sponsorship, source, date_posted, days_since_posted, growth_trend, company_size_tier,
       if(job_id IN (SELECT job_id FROM archive_postings), 'updated', 'inserted'), num_skills
FROM incoming
"""

EXPIRE_OLD_POSTINGS = f"""
SELECT job_id, date_posted, (DATE '2025-03-22' - date_posted)::INT AS days_since_posted, {_SKILL_ROW_COUNT} AS skill_rows
FROM archive_postings WHERE date_posted >= {RETENTION_CUTOFF}
"""

REALIAS_ARCHIVE_SKILLS = """
WITH renamed AS (
    SELECT s.*, if(r.spelling IS NOT NULL, r.skill, coalesce(own.name, s.skill)) AS name
    FROM archive_skills AS s LEFT JOIN skill_rules AS r ON lower(s.skill) = r.spelling
    LEFT JOIN (SELECT min(skill) AS name FROM skill_rules GROUP BY lower(skill)) AS own
      ON lower(s.skill) = lower(own.name))
SELECT job_id, name AS skill, role_category, seniority, salary_midpoint, remote_type, company_tier, date_posted,
       count(*) OVER same AS merged_rows
FROM renamed WHERE name IS NOT NULL
WINDOW same AS (PARTITION BY job_id, name) QUALIFY renamed.skill = min(renamed.skill) OVER same
"""

RECONCILE_ARCHIVE = """
SELECT job_id, 'orphan_skills' AS problem, count(*) AS skill_rows
FROM archive_skills ANTI JOIN archive_postings USING (job_id) GROUP BY job_id
UNION ALL
SELECT job_id, 'no_skills', 0 FROM archive_postings ANTI JOIN archive_skills USING (job_id)
UNION ALL
SELECT job_id, 'stale_' || name, count(*)
FROM (UNPIVOT (
    SELECT job_id, s.role_category IS DISTINCT FROM p.role_category AS role_category,
           s.seniority IS DISTINCT FROM p.seniority AS seniority,
           s.salary_midpoint IS DISTINCT FROM p.salary_midpoint AS salary_midpoint,
           s.remote_type IS DISTINCT FROM p.remote_type AS remote_type,
           s.company_tier IS DISTINCT FROM p.company_tier AS company_tier,
           s.date_posted IS DISTINCT FROM p.date_posted AS date_posted
    FROM archive_skills AS s JOIN archive_postings AS p USING (job_id)
) ON COLUMNS(* EXCLUDE (job_id)) INTO NAME name VALUE differs)
WHERE differs GROUP BY job_id, name
"""

POSTING_HISTORY = f"""
WITH sightings AS (
    SELECT *, (title, remote_type, salary_midpoint) IS DISTINCT FROM
              lag((title, remote_type, salary_midpoint)) OVER (PARTITION BY job_id ORDER BY scraped_at, seq) AS starts
    FROM (SELECT seq, job_id, title, remote_type FROM ({STANDARDIZE_POSTINGS}))
    JOIN ({CLEAN_SALARIES}) USING (seq) JOIN (SELECT seq, scraped_at FROM raw_postings) USING (seq)
    WHERE job_id IS NOT NULL AND scraped_at IS NOT NULL),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY job_id ORDER BY scraped_at, seq)::INT AS version FROM sightings)
SELECT job_id, version, title, remote_type, salary_midpoint, min(scraped_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY job_id ORDER BY version) AS valid_to, count(*) AS sightings
FROM numbered GROUP BY job_id, version, title, remote_type, salary_midpoint
"""
