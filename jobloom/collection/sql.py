"""The reading of card salaries stated independently in DuckDB SQL. The tests compare the two."""

_AMOUNT = r"\$[0-9][0-9,]*(\.[0-9]+)?k?"

CARDS_TO_RAW_POSTINGS = rf"""
WITH cards AS (
    SELECT DISTINCT *, regexp_replace(lower(salary_raw), '[\s\v\x{{85}}\pZ]', '', 'g') AS pay FROM scraped_cards),
stated AS (
    SELECT *, CASE WHEN pay SIMILAR TO
                       '((from|upto)?{_AMOUNT}|{_AMOUNT}[-\x{{2013}}]{_AMOUNT})(ayear|amonth|aweek|anhour)?'
                   THEN [regexp_replace(a, '[$,k]', '', 'g')::DOUBLE * if(a LIKE '%k', 1000, 1)
                         FOR a IN regexp_extract_all(pay, '{_AMOUNT}')] END AS amounts
    FROM cards),
yearly AS (
    SELECT *, [a * CASE WHEN pay LIKE '%year' THEN 1 WHEN pay LIKE '%month' THEN 12 WHEN pay LIKE '%week' THEN 52
                        WHEN pay LIKE '%hour' OR a < 300 THEN 2080 ELSE 1 END FOR a IN amounts] AS results
    FROM stated)
SELECT job_id, title, company, location, salary_raw, source, scraped_at,
       if(pay LIKE 'upto%', NULL, list_min(results)) AS salary_min,
       if(pay LIKE 'from%', NULL, list_max(results)) AS salary_max, list_avg(results) AS salary_midpoint
FROM yearly
"""
