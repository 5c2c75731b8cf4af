"""The listing matches stated independently in DuckDB SQL. The tests compare the two."""

from jobloom.cleaning.sql import STANDARDIZE_POSTINGS

LISTING_KEY_EXPR = " || ' ' || ".join(
    rf"nullif(nullif(regexp_replace(lower({name}), '[\s\v\x{{85}}\pZ]', '', 'g'), ''), 'unknown')"
    for name in ("title", "company", "location")
)

MATCH_CARDS_TO_POSTINGS = f"""
WITH cards AS (SELECT DISTINCT *, {LISTING_KEY_EXPR} AS listing FROM scraped_cards),
postings AS (
    SELECT *, {LISTING_KEY_EXPR} AS listing FROM raw_postings WHERE scraped_at IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY listing, scraped_at))
SELECT c.job_id, c.scraped_at, p.seq AS posting_seq, p.role_category, p.skills,
       (epoch_us(c.scraped_at) - epoch_us(p.scraped_at)) // 1000000 AS age_seconds
FROM cards AS c ASOF LEFT JOIN postings AS p ON c.listing = p.listing AND c.scraped_at >= p.scraped_at
"""

CROSS_SOURCE_OVERLAP = f"""
WITH shown AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS listings
    FROM (SELECT (date_posted, lower(title), lower(company), lower(location)) AS listing, source,
                 min(scraped_at) AS seen
          FROM (SELECT date_posted, title, company, location, source, scraped_at
                FROM ({STANDARDIZE_POSTINGS}) JOIN (SELECT seq, scraped_at FROM raw_postings) USING (seq))
          WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL))
SELECT a.source, b.source AS other_source, count(*) AS shared_listings, shared_listings / a.listings AS overlap_share,
       count(*) FILTER (a.seen < b.seen) AS seen_first
FROM shown AS a JOIN shown AS b ON a.listing = b.listing AND a.source != b.source
GROUP BY a.source, b.source, a.listings
"""
