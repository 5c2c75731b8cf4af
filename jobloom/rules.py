"""Business rule constants for cleaning and analysis."""

from datetime import datetime

# As-of timestamp used by the named queries. Jobs take their own ``as_of``.
SNAPSHOT_TIME = datetime(2025, 3, 22, 12)

# Lower-case alias -> canonical skill name, one skill per line.
SKILL_ALIASES = {
    "py": "Python",
    "python3": "Python",
    "python 3": "Python",
    "mysql": "SQL",
    "postgresql": "SQL",
    "postgres": "SQL",
    "sqlite": "SQL",
    "t-sql": "SQL",
    "pl/sql": "SQL",
    "amazon web services": "AWS",
    "gcp": "GCP",
    "google cloud": "GCP",
    "google cloud platform": "GCP",
    "azure": "Azure",
    "microsoft azure": "Azure",
    "apache spark": "Spark",
    "pyspark": "Spark",
    "apache kafka": "Kafka",
    "apache airflow": "Airflow",
    "tableau desktop": "Tableau",
    "tableau server": "Tableau",
    "powerbi": "Power BI",
    "power bi desktop": "Power BI",
    "looker studio": "Looker",
    "pytorch": "PyTorch",
    "torch": "PyTorch",
    "tensorflow 2": "TensorFlow",
    "tf": "TensorFlow",
    "scikit learn": "scikit-learn",
    "sklearn": "scikit-learn",
    "langchain": "LangChain",
    "openai": "OpenAI API",
    "llm": "LLMs",
    "large language model": "LLMs",
    "rag": "RAG",
    "retrieval augmented generation": "RAG",
    "kubernetes": "Kubernetes",
    "k8s": "Kubernetes",
    "github": "Git",
    "gitlab": "Git",
    "bitbucket": "Git",
}

# Lower-case skills that are too generic to distinguish postings.
BLOCKED_SKILLS = (
    "agile",
    "communication",
    "confluence",
    "jira",
    "linux",
    "macos",
    "microsoft office",
    "powerpoint",
    "problem solving",
    "scrum",
    "slack",
    "teamwork",
    "windows",
    "word",
    "zoom",
)

# Alias -> canonical name, or None if blocked. Under these rules "SQL" itself is title-cased to "Sql".
SKILL_RULES: dict[str, str | None] = {**SKILL_ALIASES, **dict.fromkeys(BLOCKED_SKILLS)}

# The same rules with each canonical name also mapped to itself, so that "SQL" stays "SQL".
SKILL_RULES_WITH_CANONICAL_NAMES = {
    **{skill.lower(): skill for skill in SKILL_ALIASES.values()},
    **SKILL_RULES,
}

SKILL_SEPARATORS = "[|,;/]"
MIN_SKILL_LENGTH = 2

# Flag columns and the skills that set them.
SKILL_FLAGS = {
    "requires_python": ("Python",),
    "requires_sql": ("SQL",),
    "requires_cloud": ("AWS", "GCP", "Azure"),
    "requires_llm": ("LangChain", "LLMs", "OpenAI API", "PyTorch", "RAG"),
}

# Skills that classify a posting as AI-related in the skill analyses.
AI_SKILLS = ("Hugging Face", *SKILL_FLAGS["requires_llm"])

# Lower-case alias -> work mode.
REMOTE = "Remote"
HYBRID = "Hybrid"
ON_SITE = "On-site"
WORK_MODES = {
    "remote": REMOTE,
    "fully remote": REMOTE,
    "wfh": REMOTE,
    "hybrid": HYBRID,
    "partial remote": HYBRID,
    "on-site": ON_SITE,
    "onsite": ON_SITE,
    "in office": ON_SITE,
    "in-person": ON_SITE,
}

# Values treated as null in any string column, after trimming.
PLACEHOLDERS = ("", "nan", "None")

# Field values treated as null in delivered CSV files.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Pay is in US dollars. An amount with no pay period is treated as hourly if it is below HOURLY_PAY_THRESHOLD.
PAY_PERIODS_PER_YEAR = {"year": 1, "month": 12, "week": 52, "hour": 2080}
HOURLY_PAY_THRESHOLD = 300
MIN_SALARY, MAX_SALARY = 30_000, 600_000

# Salary band -> inclusive upper bound, in ascending order.
SALARY_BANDS = {
    "<$80k": 80_000,
    "$80-110k": 110_000,
    "$110-140k": 140_000,
    "$140-170k": 170_000,
    "$170-210k": 210_000,
    "$210-280k": 280_000,
    "$280k+": 999_999,
}

# Seniority levels in ascending order; unrecognized levels rank as "Mid Level".
SENIORITY_LEVELS = ("Entry Level", "Mid Level", "Senior", "Staff/Lead", "Principal")
DEFAULT_SENIORITY_RANK = 2

# Growth trends that classify a role as high-growth.
HIGH_GROWTH_TRENDS = ("high", "very_high", "explosive")

# Company tier -> hiring tier.
HIRING_TIERS = {
    "FAANG+": "Elite",
    "Scale-up": "High Growth",
    "Enterprise": "Stable",
    "Mid-market": "Stable",
    "Startup": "Early Stage",
}
DEFAULT_HIRING_TIER = "Other"

# Maximum age in days for a posting to be fresh, recent and retained, respectively.
FRESH_DAYS, RECENT_DAYS, MAX_AGE_DAYS = 7, 30, 180

# Minimum posting counts for reporting statistics on a skill and on a location, respectively.
MIN_SKILL_POSTINGS, MIN_GROUP_POSTINGS = 15, 10

# Default for a job card's company or location when the page omits it.
UNKNOWN = "Unknown"

# Posting date formats used by other collectors, in addition to yyyy-MM-dd.
DELIVERED_DATE_FORMATS = ("MM/dd/yyyy", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss")
