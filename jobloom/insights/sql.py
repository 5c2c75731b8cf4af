"""Independent DuckDB SQL reference queries for the market insights. Tests compare the Spark results against them."""

AI_SKILLS = "('Hugging Face', 'LangChain', 'LLMs', 'OpenAI API', 'PyTorch', 'RAG')"

ROLE_GROWTH_RANKING = """
WITH counts AS (
    SELECT role_category, count(*) AS total_jobs, count(*) FILTER (days_since_posted <= 30) AS recent,
           total_jobs - recent AS older
    FROM archive_postings GROUP BY role_category),
shares AS (
    SELECT *, if(recent = 0, 0, recent / sum(recent) OVER ()) AS r, if(older = 0, 0, older / sum(older) OVER ()) AS o
    FROM counts),
growth AS (SELECT *, (r / if(o = 0, 0.001, o) - 1) * 100 AS g FROM shares)
SELECT role_category, round_even(r * 100, 0) / 100 AS recent_share, round_even(o * 100, 0) / 100 AS older_share,
       round_even(g * 100, 0) / 100 AS growth_index, total_jobs,
       row_number() OVER (ORDER BY g DESC, role_category)::INT AS rank
FROM growth
"""

SKILL_SALARY_PREMIUM = """
SELECT *, row_number() OVER (ORDER BY salary_premium_pct DESC, skill)::INT AS rank
FROM (SELECT skill, median(salary_midpoint) AS median_salary, count(salary_midpoint) AS job_count,
             round_even((median_salary - m) / m * 100 * 10, 0) / 10 AS salary_premium_pct,
             round_even(m, 0) AS market_median
      FROM (SELECT *, (SELECT median(salary_midpoint) FROM archive_postings) AS m FROM archive_skills)
      WHERE m IS NOT NULL GROUP BY skill, m HAVING job_count >= 15)
QUALIFY rank <= 20
"""

REMOTE_WORK_TREND = """
WITH used AS (
    SELECT strftime(date_posted, '%Y-%m') AS month, remote_type FROM archive_postings WHERE remote_type IS NOT NULL),
grid AS (
    SELECT month, total, unnest((SELECT list(DISTINCT remote_type) FROM used)) AS remote_type
    FROM (SELECT month, count(*) AS total FROM used GROUP BY month))
SELECT month, remote_type, coalesce(n, 0) AS postings, round_even(postings / total * 100 * 10, 0) / 10 AS share_pct
FROM grid LEFT JOIN (SELECT month, remote_type, count(*) AS n FROM used GROUP BY ALL) USING (month, remote_type)
"""

REMOTE_WORK_TREND_WIDE = (
    f"PIVOT ({REMOTE_WORK_TREND}) ON remote_type USING max(share_pct) GROUP BY month"
)

SALARY_BY_COMPANY_TIER = """
SELECT company_tier, role_category, round_even(median(salary_midpoint), 0) AS median_salary
FROM archive_postings WHERE salary_midpoint IS NOT NULL AND company_tier IS NOT NULL GROUP BY 1, 2
"""

SALARY_BY_TIER_OVERALL = """
SELECT company_tier, median(salary_midpoint) AS median_salary,
       row_number() OVER (ORDER BY median_salary DESC, company_tier)::INT AS rank
FROM archive_postings WHERE salary_midpoint IS NOT NULL AND company_tier IS NOT NULL GROUP BY company_tier
"""

TOP_SKILLS_OVERALL = """
SELECT skill, job_count,
       round_even(job_count / nullif((SELECT count(*) FROM archive_postings), 0) * 100 * 10, 0) / 10 AS pct_of_jobs,
       row_number() OVER (ORDER BY job_count DESC, skill)::INT AS rank
FROM (SELECT skill, count(*) AS job_count FROM archive_skills GROUP BY skill) QUALIFY rank <= 25
"""

SKILLS_BY_ROLE = """
SELECT role_category, skill, count(*) AS count,
       row_number() OVER (PARTITION BY role_category ORDER BY count(*) DESC, skill)::INT AS rank
FROM archive_skills GROUP BY role_category, skill QUALIFY rank <= 8
"""

SALARY_BY_SENIORITY = """
SELECT seniority,
       list_position(['Entry Level', 'Mid Level', 'Senior', 'Staff/Lead', 'Principal'], seniority) AS level_order,
       round_even(median(salary_midpoint), 0) AS median, round_even(quantile_cont(salary_midpoint, 0.25), 0) AS p25,
       round_even(quantile_cont(salary_midpoint, 0.75), 0) AS p75, count(*) AS count
FROM archive_postings WHERE salary_midpoint IS NOT NULL AND level_order > 0 GROUP BY seniority
"""

REMOTE_SALARY_GAP = """
SELECT remote_type, role_category, round_even(median(salary_midpoint), 0) AS median_salary
FROM archive_postings WHERE salary_midpoint IS NOT NULL AND remote_type IS NOT NULL GROUP BY 1, 2
"""

REMOTE_SALARY_OVERALL = """
SELECT remote_type, round_even(median(salary_midpoint), 0) AS salary_midpoint
FROM archive_postings WHERE salary_midpoint IS NOT NULL AND remote_type IS NOT NULL GROUP BY remote_type
"""

SALARY_RANGE_WIDTH = """
SELECT role_category, round_even(q[1], 0) AS p10, round_even(q[3], 0) AS p90, round_even(q[2], 0) AS median, count,
       round_even(q[3] - q[1], 0) AS range_width,
       row_number() OVER (ORDER BY range_width DESC, role_category)::INT AS rank
FROM (SELECT role_category, quantile_cont(salary_midpoint, [0.1, 0.5, 0.9]) AS q, count(*) AS count
      FROM archive_postings WHERE salary_midpoint IS NOT NULL GROUP BY role_category)
"""

LLM_SKILL_COOCCURRENCE = f"""
WITH cohort AS (SELECT DISTINCT job_id AS member FROM archive_skills WHERE skill IN {AI_SKILLS})
SELECT skill, co_occurrence_count,
       round_even(co_occurrence_count / (SELECT count(*) FROM cohort) * 100 * 10, 0) / 10 AS pct_of_llm_jobs,
       row_number() OVER (ORDER BY co_occurrence_count DESC, skill)::INT AS rank
FROM (SELECT skill, count(*) AS co_occurrence_count
      FROM archive_skills JOIN cohort ON job_id IS NOT DISTINCT FROM member
      WHERE skill NOT IN {AI_SKILLS} GROUP BY skill)
QUALIFY rank <= 15
"""

HIRING_VELOCITY = """
SELECT strftime(date_trunc('week', date_posted), '%Y-%m-%d') AS week_start, role_category, count(*) AS postings
FROM archive_postings GROUP BY ALL
"""

WEEKLY_HIRING_TOTAL = f"""
SELECT *, (total_postings / lag(total_postings) OVER (ORDER BY week_start) - 1) * 100 AS wow_change_pct
FROM (SELECT week_start, sum(postings)::BIGINT AS total_postings FROM ({HIRING_VELOCITY}) GROUP BY week_start)
"""

LOCATION_SALARY_HEAT = """
SELECT location, round_even(median(salary_midpoint), 0) AS median_salary, count(*) AS count,
       row_number() OVER (ORDER BY median(salary_midpoint) DESC, location)::INT AS rank
FROM archive_postings WHERE salary_midpoint IS NOT NULL AND location IS NOT NULL
GROUP BY location HAVING count(*) >= 10
"""

INSIGHT_HEADLINES = f"""
WITH asked(report_key, metrics) AS (VALUES
    ('role_growth', ['top']), ('skill_salary_premium', ['top', 'second']), ('remote_trend', ['change']),
    ('salary_by_tier', ['top', 'bottom']), ('top_skills', ['top', 'second', 'third']),
    ('salary_seniority', ['multiplier']), ('remote_salary_gap', ['gap']), ('salary_range_width', ['top']),
    ('llm_cooccurrence', ['top']), ('hiring_velocity', ['trend']), ('location_salary', ['top', 'top_count'])),
told(report_key, metric, label, value) AS (
    SELECT 'role_growth', 'top', role_category, growth_index FROM ({ROLE_GROWTH_RANKING}) WHERE rank = 1
    UNION ALL
    SELECT 'skill_salary_premium', ['top', 'second'][rank], skill, salary_premium_pct FROM ({SKILL_SALARY_PREMIUM})
    UNION ALL
    SELECT 'top_skills', ['top', 'second', 'third'][rank], skill, job_count FROM ({TOP_SKILLS_OVERALL})
    UNION ALL
    SELECT 'salary_by_tier', 'top', company_tier, median_salary FROM ({SALARY_BY_TIER_OVERALL}) WHERE rank = 1
    UNION ALL
    SELECT 'salary_by_tier', 'bottom', arg_max(company_tier, rank), min(median_salary)
    FROM ({SALARY_BY_TIER_OVERALL})
    UNION ALL
    SELECT 'salary_range_width', 'top', role_category, range_width FROM ({SALARY_RANGE_WIDTH}) WHERE rank = 1
    UNION ALL
    SELECT 'llm_cooccurrence', 'top', skill, pct_of_llm_jobs FROM ({LLM_SKILL_COOCCURRENCE}) WHERE rank = 1
    UNION ALL
    SELECT 'location_salary', unnest(['top', 'top_count']), location, unnest([median_salary, count])
    FROM ({LOCATION_SALARY_HEAT}) WHERE rank = 1
    UNION ALL
    SELECT 'salary_seniority', 'multiplier', NULL,
           max(median) FILTER (level_order = 5) / max(median) FILTER (level_order = 1)
    FROM ({SALARY_BY_SENIORITY})
    UNION ALL
    SELECT 'remote_trend', 'change', if(v > 0, 'increased', 'decreased'), v
    FROM (SELECT coalesce(arg_max(share_pct, month) - arg_min(share_pct, month), 0) AS v
          FROM ({REMOTE_WORK_TREND}) WHERE remote_type = 'Remote')
    UNION ALL
    SELECT 'remote_salary_gap', 'gap', if(v > 0, 'premium', 'penalty'), v
    FROM (SELECT coalesce(max(salary_midpoint) FILTER (remote_type = 'Remote'), 0) AS away,
                 max(salary_midpoint) FILTER (remote_type = 'On-site') AS office,
                 coalesce((away - office) / office * 100, 0) AS v
          FROM ({REMOTE_SALARY_OVERALL}))
    UNION ALL
    SELECT 'hiring_velocity', 'trend', if(v > 0, 'accelerating', 'decelerating'), v
    FROM (SELECT avg(wow_change_pct) AS v FROM (FROM ({WEEKLY_HIRING_TOTAL}) ORDER BY week_start DESC LIMIT 4))
    WHERE v IS NOT NULL)
SELECT report_key, metric, label, value
FROM (SELECT report_key, unnest(metrics) AS metric FROM asked) LEFT JOIN told USING (report_key, metric)
"""
