"""What the end-to-end runs must return, stated in DuckDB SQL. The tests compare the two."""

from jobloom.archive.sql import UPSERT_ARCHIVE
from jobloom.cleaning.sql import (
    BAND_SALARY,
    BUILD_SKILLS_TABLE,
    CLEAN_POSTINGS,
    DEDUPLICATE_POSTINGS,
    RETENTION_CUTOFF,
    VALIDATE_POSTINGS,
)
from jobloom.insights.sql import INSIGHT_HEADLINES

MARKET_RUN = f"""
WITH archive_postings AS MATERIALIZED ({CLEAN_POSTINGS}), archive_skills AS MATERIALIZED ({BUILD_SKILLS_TABLE})
SELECT * FROM ({INSIGHT_HEADLINES})
UNION ALL SELECT 'run', 'raw_rows', NULL, count(*) FROM raw_postings
UNION ALL SELECT 'run', 'cleaned_rows', NULL, count(*) FROM archive_postings
UNION ALL SELECT 'run', 'skill_rows', NULL, count(*) FROM archive_skills
"""

_DRIFT_COLUMNS = (
    "role_category, seniority, company_tier, location, remote_type, source, salary_band"
)

GATED_PUBLISH_RUN = f"""
WITH survivors AS (SELECT reasons FROM ({VALIDATE_POSTINGS}) SEMI JOIN ({DEDUPLICATE_POSTINGS}) USING (seq)),
cells AS (
    SELECT is_new, subject, category FROM (
        SELECT true AS is_new, {_DRIFT_COLUMNS} FROM ({CLEAN_POSTINGS})
        UNION ALL SELECT false, {_DRIFT_COLUMNS} FROM archive_postings JOIN ({BAND_SALARY}) USING (job_id)
    ) UNPIVOT INCLUDE NULLS (category FOR subject IN ({_DRIFT_COLUMNS}))
    UNION ALL SELECT true, 'skill', skill FROM ({BUILD_SKILLS_TABLE})
    UNION ALL SELECT false, 'skill', skill FROM archive_skills),
shares AS (
    SELECT is_new, subject, category, count(*) / sum(count(*)) OVER (PARTITION BY is_new, subject) AS share
    FROM cells GROUP BY is_new, subject, category),
gaps AS (
    SELECT subject, abs(sum(if(is_new, share, -share))) AS gap FROM shares
    WHERE subject IN (SELECT subject FROM shares GROUP BY subject HAVING count(DISTINCT is_new) = 2)
    GROUP BY subject, category),
checks AS (
    SELECT 'rejected' AS check_name, subject,
           (SELECT avg((subject IN reasons OR subject = 'any' AND reasons != [])::INT) FROM survivors) AS value
    FROM unnest(['missing_title', 'missing_company', 'missing_role', 'bad_date', 'too_old', 'no_skills', 'any'])
        AS subjects(subject)
    UNION ALL
    SELECT 'drift', subject, sum(gap) / 2
    FROM unnest(string_split('{_DRIFT_COLUMNS}, skill', ', ')) AS subjects(subject) LEFT JOIN gaps USING (subject)
    GROUP BY subject)
SELECT *, bool_and(passed) OVER () AS published
FROM (SELECT *, coalesce(value <= 0.25, check_name = 'drift') AS passed FROM checks)
"""

_METRICS_AND_ROW_COUNTS = f"""
SELECT * FROM ({INSIGHT_HEADLINES})
UNION ALL SELECT 'run', 'postings', NULL, count(*) FROM archive_postings
UNION ALL SELECT 'run', 'skill_rows', NULL, count(*) FROM archive_skills
"""

ARCHIVE_REFRESH_RUN = f"""
WITH merged AS MATERIALIZED ({UPSERT_ARCHIVE}),
merged_skills AS MATERIALIZED (
    SELECT job_id, skill, salary_midpoint, date_posted FROM archive_skills
    WHERE job_id NOT IN (SELECT job_id FROM merged WHERE action != 'kept')
    UNION ALL
    SELECT job_id, skill, salary_midpoint, date_posted FROM ({BUILD_SKILLS_TABLE})
    WHERE job_id IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY job_id)),
previous(report_key, metric, previous_label, previous_value) AS ({_METRICS_AND_ROW_COUNTS}),
refreshed AS (
    WITH archive_postings AS (
        SELECT * REPLACE (DATE '2025-03-22' - date_posted AS days_since_posted)
        FROM merged WHERE date_posted >= {RETENTION_CUTOFF}),
    archive_skills AS (
        SELECT s.* FROM merged_skills AS s LEFT JOIN merged USING (job_id)
        WHERE coalesce(merged.date_posted, s.date_posted) >= {RETENTION_CUTOFF})
    {_METRICS_AND_ROW_COUNTS})
SELECT * FROM previous JOIN refreshed USING (report_key, metric)
"""

INCREMENTAL_CLEAN = f"""
SELECT seq, job_id, title, company, role_category, date_posted, salary_midpoint, skills_clean, salary_vs_median_pct
FROM ({CLEAN_POSTINGS})
"""
