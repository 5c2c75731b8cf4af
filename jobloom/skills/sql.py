"""The skill analyses that SQL can state, written independently for DuckDB. The tests compare the two."""

from jobloom.cleaning.sql import PARSE_SKILLS

SKILL_GROWTH_RANKING = """
WITH aged AS (SELECT job_id, coalesce(days_since_posted <= 30, false) AS recent FROM archive_postings),
shares AS (
    SELECT *, if(recent_jobs = 0, 0, recent_jobs / (SELECT count(*) FROM aged WHERE recent)) AS recent_share,
           if(older_jobs = 0, 0, older_jobs / (SELECT count(*) FROM aged WHERE NOT recent)) AS older_share
    FROM (SELECT skill, count(*) FILTER (recent) AS recent_jobs, count(*) FILTER (NOT recent) AS older_jobs
          FROM archive_skills JOIN aged USING (job_id) GROUP BY skill HAVING count(*) >= 15))
SELECT *, (recent_share / if(older_share = 0, 0.001, older_share) - 1) * 100 AS growth_index,
       row_number() OVER (ORDER BY round(growth_index, 6) DESC, skill)::INT AS rank
FROM shares
"""

SKILL_PAIR_NETWORK = """
WITH counted AS (
    SELECT job_id, skill, count(*) OVER (PARTITION BY skill) AS jobs FROM archive_skills QUALIFY jobs >= 15)
SELECT *, shared_jobs * (SELECT count(DISTINCT job_id) FROM archive_skills) / (jobs_a * jobs_b) AS lift,
       shared_jobs / (jobs_a + jobs_b - shared_jobs) AS jaccard
FROM (SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS shared_jobs, a.jobs AS jobs_a, b.jobs AS jobs_b
      FROM counted AS a JOIN counted AS b ON a.job_id = b.job_id AND a.skill < b.skill GROUP BY ALL)
WHERE shared_jobs >= 15
"""

_WORD_BOUNDARY_TEMPLATE = (
    r"'A' || regexp_replace({}, '[^\pL\p{{Nd}}]', 'Z\0A', 'g') || 'Z'"
)

SKILLS_FROM_DESCRIPTIONS = f"""
WITH texts AS MATERIALIZED (SELECT seq, {_WORD_BOUNDARY_TEMPLATE.format("lower(description_snippet)")} AS haystack FROM raw_postings),
phrases AS MATERIALIZED (
    SELECT *, {_WORD_BOUNDARY_TEMPLATE.format("phrase")} AS needle
    FROM (SELECT skill, lower(unnest([spelling, skill])) AS phrase FROM skill_rules WHERE skill IS NOT NULL)
    WHERE phrase != ''),
mentions AS (
    SELECT seq, skill, first(phrase ORDER BY length(phrase) DESC, phrase) AS phrase
    FROM texts JOIN phrases ON contains(haystack, needle) GROUP BY seq, skill)
SELECT seq, skill, phrase FROM mentions JOIN ({PARSE_SKILLS}) USING (seq)
WHERE NOT list_contains([lower(listed) FOR listed IN skills_list], lower(skill))
"""
