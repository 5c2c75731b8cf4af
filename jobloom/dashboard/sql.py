"""The dashboard queries stated independently in DuckDB SQL. The tests compare the two."""

from jobloom.cleaning.sql import BAND_SALARY

_FILTER_PREDICATE = """
    (coalesce(list_count(role_categories), 0) = 0 OR list_contains(role_categories, role_category))
    AND (coalesce(list_count(seniorities), 0) = 0 OR list_contains(seniorities, seniority))
    AND (coalesce(list_count(remote_types), 0) = 0 OR list_contains(remote_types, remote_type))
    AND (coalesce(list_count(company_tiers), 0) = 0 OR list_contains(company_tiers, company_tier))
"""

FILTER_FACETS = f"""
SELECT filter_id, count(job_id) AS postings, count(DISTINCT company) AS companies,
       median(salary_midpoint) AS median_salary, avg((remote_type = 'Remote')::INT) AS remote_share
FROM saved_filters LEFT JOIN archive_postings ON {_FILTER_PREDICATE} GROUP BY filter_id
"""

FACET_KPIS = """
SELECT grouping(role_category, seniority, remote_type, company_tier)::INT AS unset_mask,
       role_category, seniority, remote_type, company_tier, count(*) AS postings,
       median(salary_midpoint) AS median_salary, avg((remote_type = 'Remote')::INT) AS remote_share
FROM archive_postings GROUP BY CUBE (role_category, seniority, remote_type, company_tier) HAVING postings > 0
"""

FILTERED_TOP_SKILLS = f"""
WITH matches AS (
    SELECT filter_id, job_id, count(*) OVER (PARTITION BY filter_id) AS jobs
    FROM saved_filters JOIN archive_postings ON {_FILTER_PREDICATE})
SELECT filter_id, skill, count(*) AS job_count, round_even(job_count / jobs * 100 * 10, 0) / 10 AS pct_of_jobs,
       row_number() OVER (PARTITION BY filter_id ORDER BY job_count DESC, skill)::INT AS rank
FROM matches JOIN archive_skills USING (job_id) GROUP BY filter_id, jobs, skill QUALIFY rank <= 25
"""

SKILL_ROLE_HEATMAP = """
WITH asked AS (SELECT skill, p.role_category FROM archive_skills JOIN archive_postings AS p USING (job_id)),
leaders AS (SELECT skill, count(*) AS skill_jobs FROM asked GROUP BY skill ORDER BY skill_jobs DESC, skill LIMIT 25),
grid AS (
    SELECT *, unnest((SELECT list(skill) FROM leaders)) AS skill, (SELECT count(*) FROM archive_postings) AS jobs
    FROM (SELECT role_category, count(*) AS role_jobs FROM archive_postings GROUP BY role_category))
SELECT skill, role_category, coalesce(n, 0) AS job_count, job_count / role_jobs AS share,
       share / (skill_jobs / jobs) AS lift
FROM grid JOIN leaders USING (skill)
LEFT JOIN (SELECT skill, role_category, count(*) AS n FROM asked GROUP BY ALL) USING (skill, role_category)
"""

FILTERED_SKILL_ROLE_HEATMAP = f"""
WITH held AS (SELECT filter_id, job_id, role_category FROM saved_filters JOIN archive_postings ON {_FILTER_PREDICATE}),
roles AS (
    SELECT *, sum(role_jobs) OVER (PARTITION BY filter_id) AS jobs
    FROM (SELECT filter_id, role_category, count(*) AS role_jobs FROM held GROUP BY ALL)),
cells AS (
    SELECT filter_id, skill, held.role_category, count(*) AS n
    FROM held JOIN archive_skills USING (job_id) GROUP BY ALL)
SELECT filter_id, skill, role_category, rank, coalesce(n, 0) AS job_count, coalesce(n, 0) / role_jobs AS share,
       share / (leaders.job_count / jobs) AS lift
FROM ({FILTERED_TOP_SKILLS}) AS leaders JOIN roles USING (filter_id)
LEFT JOIN cells USING (filter_id, skill, role_category)
"""

SALARY_BAND_DISTRIBUTION = f"""
WITH banded AS (
    SELECT role_category, salary_band FROM archive_postings JOIN ({BAND_SALARY}) USING (job_id)
    WHERE salary_band IS NOT NULL),
grid AS (
    SELECT *, unnest(range(1, 8))::INT AS band_order,
           unnest(['<$80k', '$80-110k', '$110-140k', '$140-170k', '$170-210k', '$210-280k', '$280k+']) AS salary_band
    FROM (SELECT role_category, count(*) AS total FROM banded GROUP BY role_category))
SELECT role_category, salary_band, band_order, coalesce(n, 0) AS postings, postings / total AS share,
       sum(postings) OVER (PARTITION BY role_category ORDER BY band_order) / total AS cumulative_share
FROM grid LEFT JOIN (SELECT *, count(*) AS n FROM banded GROUP BY ALL) USING (role_category, salary_band)
"""

LOCATION_ROLE_SALARY_HEAT = """
SELECT location, role_category, count(*) AS postings, median(salary_midpoint) AS median_salary,
       median_salary / role_median AS pay_index,
       row_number() OVER (PARTITION BY role_category ORDER BY median_salary DESC, location)::INT AS rank
FROM (SELECT *, median(salary_midpoint) OVER (PARTITION BY role_category) AS role_median FROM archive_postings)
WHERE salary_midpoint IS NOT NULL AND location IS NOT NULL
GROUP BY location, role_category, role_median HAVING postings >= 10
"""

EXPORT_CURATED = """
SELECT archive_postings.*, coalesce(names, []) AS skills_list, len(skills_list) AS skill_rows
FROM archive_postings
LEFT JOIN (SELECT job_id, list(skill ORDER BY skill) AS names FROM archive_skills GROUP BY job_id) USING (job_id)
"""

READ_CURATED = f"SELECT * EXCLUDE (skills_list) FROM ({EXPORT_CURATED})"

WRITE_CURATED = "SELECT * FROM archive_skills"
