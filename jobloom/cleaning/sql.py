"""Independent DuckDB SQL reference implementations of the cleaning queries, which the tests compare with Spark."""

_PADDING = r"'^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$'"
_STORED_PADDING = r"'^[\s\v\x1c-\x1f\x{85}\pZ]+|[\s\v\x1c-\x1f\x{85}\pZ]+$'"
_TEXT_COLUMNS = """job_id, title, role_category, seniority, company, company_tier, industry, location,
    remote_type, salary_midpoint, skills, education_required, visa_sponsorship, benefits, description_snippet,
    source, date_posted, growth_trend, company_size_tier"""

_SALARY_BAND = """CASE WHEN salary_midpoint <= 80000 THEN '<$80k' WHEN salary_midpoint <= 110000 THEN '$80-110k'
    WHEN salary_midpoint <= 140000 THEN '$110-140k' WHEN salary_midpoint <= 170000 THEN '$140-170k'
    WHEN salary_midpoint <= 210000 THEN '$170-210k' WHEN salary_midpoint <= 280000 THEN '$210-280k'
    WHEN salary_midpoint > 280000 THEN '$280k+' END"""

DEDUP_BY_ID = "SELECT min(seq) AS seq, job_id FROM raw_postings GROUP BY job_id"

DEDUP_BY_LISTING = "SELECT min(seq) AS seq, title, company, location, date_posted FROM raw_postings GROUP BY ALL"

DEDUPLICATE_POSTINGS = f"""
SELECT * FROM raw_postings WHERE seq IN (
    SELECT min(seq) FROM raw_postings WHERE seq IN (SELECT seq FROM ({DEDUP_BY_ID}))
    GROUP BY title, company, location, date_posted)
"""

NORMALIZE_STRINGS = f"""
SELECT seq, nullif(nullif(nullif(COLUMNS(* EXCLUDE (seq)), ''), 'nan'), 'None')
FROM (SELECT seq, regexp_replace(COLUMNS(* EXCLUDE (seq)), {_STORED_PADDING}, '', 'g')
      FROM (SELECT seq, {_TEXT_COLUMNS} FROM raw_postings))
"""

STANDARDIZE_POSTINGS = f"""
SELECT *, strftime(date_posted, '%Y-%m') AS year_month, weekofyear(date_posted)::INT AS week
FROM (
    SELECT * REPLACE (
        CASE WHEN lower(remote_type) IN ('remote', 'fully remote', 'wfh') THEN 'Remote'
             WHEN lower(remote_type) IN ('hybrid', 'partial remote') THEN 'Hybrid'
             WHEN lower(remote_type) IN ('on-site', 'onsite', 'in office', 'in-person') THEN 'On-site'
             ELSE remote_type END AS remote_type,
        CASE WHEN date_posted SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' AND date_posted >= '0001'
             THEN try_cast(date_posted AS DATE) END AS date_posted)
    FROM ({NORMALIZE_STRINGS}))
"""

NORMALIZE_REMOTE_TYPE = f"SELECT seq, remote_type FROM ({STANDARDIZE_POSTINGS})"

DERIVE_CALENDAR = (
    f"SELECT seq, date_posted, year_month, week FROM ({STANDARDIZE_POSTINGS})"
)

ANNUALIZE_SALARY = f"""
SELECT seq, if(amount < 300, amount * 2080, amount) AS salary_midpoint,
       coalesce(amount < 300, false) AS was_hourly
FROM (SELECT seq, CASE WHEN salary_midpoint SIMILAR TO '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'
                       THEN try_cast(salary_midpoint AS DOUBLE) END AS amount
      FROM ({NORMALIZE_STRINGS}))
"""

NULL_SALARY_OUTLIERS = f"""
SELECT seq, if(was_outlier, NULL, salary_midpoint) AS salary_midpoint, was_outlier
FROM (SELECT *, coalesce(salary_midpoint NOT BETWEEN 30000 AND 600000, false) AS was_outlier
      FROM ({ANNUALIZE_SALARY}))
"""

BAND_SALARY = f"SELECT job_id, salary_midpoint, {_SALARY_BAND} AS salary_band FROM archive_postings"

CLEAN_SALARIES = f"""
SELECT seq, salary_midpoint, {_SALARY_BAND} AS salary_band, was_hourly, was_outlier
FROM ({NULL_SALARY_OUTLIERS}) JOIN (SELECT seq, was_hourly FROM ({ANNUALIZE_SALARY})) USING (seq)
"""

PARSE_SKILLS = rf"""
WITH pieces AS (
    SELECT seq, lower(regexp_replace(unnest(regexp_split_to_array(skills, '[|,;/]')), {_PADDING}, '', 'g')) AS piece
    FROM ({NORMALIZE_STRINGS})),
named AS (
    SELECT seq, if(spelling IS NOT NULL, skill, array_to_string(list_transform(
        regexp_extract_all(piece, '[\p{{Ll}}\p{{Lu}}\p{{Lt}}]+|[^\p{{Ll}}\p{{Lu}}\p{{Lt}}]+'),
        lambda run: upper(run[1]) || run[2:]), '')) AS name
    FROM pieces LEFT JOIN skill_rules ON piece = spelling),
lists AS (
    SELECT seq, coalesce(names, []) AS skills_list
    FROM raw_postings LEFT JOIN (
        SELECT seq, list_sort(list(DISTINCT name)) AS names FROM named WHERE length(name) >= 2 GROUP BY seq
    ) USING (seq))
SELECT seq, skills_list, len(skills_list)::INT AS num_skills,
       coalesce(array_to_string(skills_list, '|'), '') AS skills_clean,
       list_contains(skills_list, 'Python') AS requires_python, list_contains(skills_list, 'SQL') AS requires_sql,
       list_has_any(skills_list, ['AWS', 'Azure', 'GCP']) AS requires_cloud,
       list_has_any(skills_list, ['LangChain', 'LLMs', 'OpenAI API', 'PyTorch', 'RAG']) AS requires_llm
FROM lists
"""

SUMMARIZE_SKILLS = f"SELECT seq, num_skills, skills_clean FROM ({PARSE_SKILLS})"

FLAG_SKILLS = f"SELECT seq, requires_python, requires_sql, requires_cloud, requires_llm FROM ({PARSE_SKILLS})"

EXPLODE_SKILLS = f"SELECT seq, unnest(skills_list) AS skill FROM ({PARSE_SKILLS})"

REQUIRE_FIELDS = f"""
SELECT seq, title, company, role_category FROM ({NORMALIZE_STRINGS})
WHERE title IS NOT NULL AND company IS NOT NULL AND role_category IS NOT NULL
"""

RETENTION_CUTOFF = "TIMESTAMP '2025-03-22 12:00:00' - INTERVAL 180 DAY"

KEEP_RECENT = f"SELECT seq, date_posted FROM ({STANDARDIZE_POSTINGS}) WHERE date_posted >= {RETENTION_CUTOFF}"

REQUIRE_SKILLS = f"SELECT * FROM ({SUMMARIZE_SKILLS}) WHERE num_skills > 0"

VALIDATE_POSTINGS = f"""
SELECT seq, len(reasons) = 0 AS is_valid, reasons
FROM (SELECT seq, list_filter([
          if(title IS NULL, 'missing_title', NULL), if(company IS NULL, 'missing_company', NULL),
          if(role_category IS NULL, 'missing_role', NULL), if(date_posted IS NULL, 'bad_date', NULL),
          if(date_posted < {RETENTION_CUTOFF}, 'too_old', NULL), if(num_skills = 0, 'no_skills', NULL)
      ], lambda reason: reason IS NOT NULL) AS reasons
      FROM ({STANDARDIZE_POSTINGS}) JOIN ({PARSE_SKILLS}) USING (seq))
"""

_FEATURES = """
    CASE seniority WHEN 'Entry Level' THEN 1 WHEN 'Senior' THEN 3 WHEN 'Staff/Lead' THEN 4
         WHEN 'Principal' THEN 5 ELSE 2 END AS seniority_rank,
    round_even((salary_midpoint - median(salary_midpoint) OVER (PARTITION BY role_category))
               / median(salary_midpoint) OVER (PARTITION BY role_category) * 100 * 10, 0) / 10
        AS salary_vs_median_pct,
    coalesce(growth_trend IN ('high', 'very_high', 'explosive'), false) AS is_high_growth_role,
    coalesce(days_since_posted <= 7, false) AS is_fresh_posting,
    CASE company_tier WHEN 'FAANG+' THEN 'Elite' WHEN 'Scale-up' THEN 'High Growth' WHEN 'Enterprise' THEN 'Stable'
         WHEN 'Mid-market' THEN 'Stable' WHEN 'Startup' THEN 'Early Stage' ELSE 'Other' END AS hiring_tier
"""
_WITH_FEATURES = f"(SELECT *, {_FEATURES} FROM archive_postings)"

ENGINEER_FEATURES = f"SELECT job_id, {_FEATURES} FROM archive_postings"

RANK_SENIORITY = f"SELECT job_id, seniority, seniority_rank FROM {_WITH_FEATURES}"

SALARY_VS_ROLE_MEDIAN = f"SELECT job_id, role_category, salary_midpoint, salary_vs_median_pct FROM {_WITH_FEATURES}"

FLAG_HIGH_GROWTH = (
    f"SELECT job_id, growth_trend, is_high_growth_role FROM {_WITH_FEATURES}"
)

FLAG_FRESH = f"SELECT job_id, days_since_posted, is_fresh_posting FROM {_WITH_FEATURES}"

LABEL_HIRING_TIER = f"SELECT job_id, company_tier, hiring_tier FROM {_WITH_FEATURES}"

CLEAN_POSTINGS = f"""
SELECT seq, job_id, title, role_category, seniority, company, company_tier, industry, location, remote_type,
       is_remote, if(isnan(salary_min), NULL, salary_min) AS salary_min,
       if(isnan(salary_max), NULL, salary_max) AS salary_max,
       salary_midpoint, num_skills_required, yoe_min, yoe_max, education_required, visa_sponsorship, source,
       date_posted, days_since_posted, growth_trend, company_size_tier, year_month, week, salary_band,
       skills_list, num_skills, skills_clean, requires_python, requires_sql, requires_cloud, requires_llm,
       {_FEATURES}
FROM (SELECT seq, is_remote, salary_min, salary_max, num_skills_required, yoe_min, yoe_max, days_since_posted
      FROM ({DEDUPLICATE_POSTINGS}))
JOIN (SELECT * EXCLUDE (salary_midpoint) FROM ({STANDARDIZE_POSTINGS})) USING (seq)
JOIN ({CLEAN_SALARIES}) USING (seq)
JOIN ({PARSE_SKILLS}) USING (seq)
WHERE title IS NOT NULL AND company IS NOT NULL AND role_category IS NOT NULL
  AND date_posted >= {RETENTION_CUTOFF} AND num_skills > 0
"""

BUILD_SKILLS_TABLE = f"""
SELECT seq, job_id, unnest(skills_list) AS skill, role_category, seniority, salary_midpoint, remote_type,
       company_tier, date_posted, is_high_growth_role
FROM ({CLEAN_POSTINGS})
"""

STEP_AUDIT = f"""
WITH counts AS (
    SELECT (SELECT count(*) FROM raw_postings) AS delivered,
           (SELECT count(*) FROM ({DEDUPLICATE_POSTINGS})) AS firsts,
           (SELECT count(*) FROM ({CLEAN_POSTINGS})) AS kept)
SELECT *, rows_before - rows_after AS rows_removed,
       if(rows_before = 0, 0, round_even(rows_removed / rows_before * 100 * 100, 0) / 100) AS pct_removed
FROM (SELECT 'deduplication' AS step, delivered AS rows_before, firsts AS rows_after FROM counts
      UNION ALL SELECT 'remove_invalid', firsts, kept FROM counts)
"""

TABLE_SHAPE = f"""
SELECT 'raw' AS name, count(*) AS "rows", 27 AS cols FROM raw_postings
UNION ALL SELECT 'final', count(*), 38 FROM ({CLEAN_POSTINGS})
"""

NULL_SUMMARY = f"""
SELECT name, "nulls"
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (seq))) FROM ({CLEAN_POSTINGS}))
      ON COLUMNS(*) INTO NAME name VALUE "nulls")
WHERE "nulls" > 0
"""

CLEANING_REPORT = f"""
SELECT 'steps' AS section, step AS name, metric, value::DOUBLE AS value
FROM (UNPIVOT ({STEP_AUDIT}) ON COLUMNS(* EXCLUDE (step)) INTO NAME metric VALUE value)
UNION ALL
SELECT 'shape', name, metric, value FROM (UNPIVOT ({TABLE_SHAPE}) ON "rows", cols INTO NAME metric VALUE value)
UNION ALL
SELECT 'null_summary', name, 'nulls', "nulls" FROM ({NULL_SUMMARY})
"""

QUALITY_COUNTERS = f"""
SELECT count(*) AS rows_checked, count(*) FILTER (was_hourly) AS hourly_converted,
       count(*) FILTER (was_outlier) AS outliers_nulled, count(*) FILTER (num_skills = 0) AS without_skills
FROM (SELECT seq FROM ({DEDUPLICATE_POSTINGS})) JOIN ({CLEAN_SALARIES}) USING (seq) JOIN ({PARSE_SKILLS}) USING (seq)
"""

SOURCE_QUALITY_SCORECARD = f"""
SELECT source, count(*) AS raw_rows, count(*) FILTER (fate = 'id') AS id_duplicates,
       count(*) FILTER (fate = 'listing') AS listing_duplicates, count(*) FILTER (fate = 'invalid') AS invalid_rows,
       count(*) FILTER (fate = 'kept') AS kept_rows,
       count(*) FILTER (fate = 'kept' AND salary_midpoint IS NULL) AS kept_without_salary,
       kept_rows / raw_rows AS kept_share
FROM (SELECT delivered.source, kept.salary_midpoint,
             CASE WHEN seq NOT IN (SELECT seq FROM ({DEDUP_BY_ID})) THEN 'id'
                  WHEN seq NOT IN (SELECT seq FROM ({DEDUPLICATE_POSTINGS})) THEN 'listing'
                  WHEN kept.title IS NULL THEN 'invalid' ELSE 'kept' END AS fate
      FROM ({STANDARDIZE_POSTINGS}) AS delivered LEFT JOIN ({CLEAN_POSTINGS}) AS kept USING (seq))
GROUP BY source
"""
