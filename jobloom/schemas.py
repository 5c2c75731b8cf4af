"""Table schemas, as ordered ``{name: Spark type}`` mappings."""

from collections.abc import Mapping

RAW_COLUMNS = {
    "job_id": "string",
    "title": "string",
    "role_category": "string",
    "seniority": "string",
    "company": "string",
    "company_tier": "string",
    "industry": "string",
    "location": "string",
    "remote_type": "string",
    "is_remote": "boolean",
    "salary_min": "double",
    "salary_max": "double",
    "salary_midpoint": "string",
    "skills": "string",
    "num_skills_required": "int",
    "yoe_min": "int",
    "yoe_max": "int",
    "education_required": "string",
    "visa_sponsorship": "string",
    "benefits": "string",
    "description_snippet": "string",
    "source": "string",
    "date_posted": "string",
    "days_since_posted": "int",
    "growth_trend": "string",
    "company_size_tier": "string",
    "scraped_at": "timestamp_ntz",
}

# ``seq`` is the arrival order: the "first" of several rows is the one with the smallest seq.
RAW_POSTINGS = {"seq": "bigint", **RAW_COLUMNS}

# Raw columns that cleaning requires, and those that it drops.
REQUIRED_COLUMNS = ("job_id", "title", "company", "role_category")
COLLECTION_ONLY_COLUMNS = ("skills", "benefits", "description_snippet", "scraped_at")

# Deduplication key: rows that match on these columns are the same listing, regardless of job ID.
LISTING_COLUMNS = ("title", "company", "location", "date_posted")

ARCHIVE_POSTINGS = {
    **{
        name: dtype
        for name, dtype in RAW_COLUMNS.items()
        if name not in COLLECTION_ONLY_COLUMNS
    },
    "salary_midpoint": "double",
    "date_posted": "date",
}

# Posting schema after the row-level cleaning steps.
CLEANED_ROWS = {
    "seq": "bigint",
    **ARCHIVE_POSTINGS,
    "year_month": "string",
    "week": "int",
    "salary_band": "string",
    "skills_list": "array<string>",
    "num_skills": "int",
    "skills_clean": "string",
    "requires_python": "boolean",
    "requires_sql": "boolean",
    "requires_cloud": "boolean",
    "requires_llm": "boolean",
}

CLEANED_POSTINGS = {
    **CLEANED_ROWS,
    "seniority_rank": "int",
    "salary_vs_median_pct": "double",
    "is_high_growth_role": "boolean",
    "is_fresh_posting": "boolean",
    "hiring_tier": "string",
}

# Posting columns denormalized onto each skill row, so that most skill analyses avoid a join.
DENORMALIZED_SKILL_COLUMNS = (
    "role_category",
    "seniority",
    "salary_midpoint",
    "remote_type",
    "company_tier",
    "date_posted",
)
ARCHIVE_SKILLS = {
    "job_id": "string",
    "skill": "string",
    **{name: ARCHIVE_POSTINGS[name] for name in DENORMALIZED_SKILL_COLUMNS},
}

LISTING_PAGES = {
    "page_id": "bigint",
    "crawl_id": "bigint",
    "page_no": "int",
    "source": "string",
    "url": "string",
    "http_status": "int",
    "fetched_at": "timestamp_ntz",
    "html": "string",
}

SCRAPED_CARDS = {
    "job_id": "string",
    "title": "string",
    "company": "string",
    "location": "string",
    "salary_raw": "string",
    "source": "string",
    "scraped_at": "timestamp_ntz",
}

CSV_DROPS = {
    "file_id": "bigint",
    "file_name": "string",
    "delivered_at": "timestamp_ntz",
    "body": "string",
}

SKILL_RULES = {"spelling": "string", "skill": "string"}

# Filterable posting column -> the saved filter column that lists the selected values.
FACETS = {
    "role_category": "role_categories",
    "seniority": "seniorities",
    "remote_type": "remote_types",
    "company_tier": "company_tiers",
}
SAVED_FILTERS = {
    "filter_id": "bigint",
    **dict.fromkeys(FACETS.values(), "array<string>"),
}

TABLES = {
    "listing_pages": LISTING_PAGES,
    "described_pages": LISTING_PAGES,
    "scraped_cards": SCRAPED_CARDS,
    "csv_drops": CSV_DROPS,
    "raw_postings": RAW_POSTINGS,
    "archive_postings": ARCHIVE_POSTINGS,
    "archive_skills": ARCHIVE_SKILLS,
    "skill_rules": SKILL_RULES,
    "saved_filters": SAVED_FILTERS,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
