"""Generate small edge-case tables with nulls, whitespace padding, ties, duplicates, malformed text and skewed keys.

Each hot key accounts for about a third of its table's rows. All values are synthetic, and the HTML and CSV are
malformed on purpose.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from jobloom.rules import SKILL_RULES
from jobloom.schemas import RAW_COLUMNS, DENORMALIZED_SKILL_COLUMNS, TABLES
from jobloom.sources.tables import table_path

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

ROLES = (
    ["Data Engineering"] * 4
    + ["Data Analysis"] * 3
    + ["data analysis", "Applied AI", "Rôle 😀"]
)
SENIORITIES = ["Senior"] * 4 + [
    "Entry Level",
    "Mid Level",
    "Staff/Lead",
    "Principal",
    "senior",
    "Intern",
    None,
]
COMPANY_TIERS = ["Startup"] * 3 + [
    "FAANG+",
    "Scale-up",
    "Enterprise",
    "Mid-market",
    "Agency",
    None,
]
LOCATIONS = ["Oakby, QA"] * 5 + [
    "OAKBY, QA",
    "Elm Vale, QE",
    "Elm Vale, QE",
    "Ström, ZB",
    "Unknown",
    None,
]
TITLES = ["Data Engineer"] * 4 + [
    "DATA ENGINEER",
    "DataEngineer",
    'Analyst, "Core"',
    "LLM Developer",
    "データ分析",
]
COMPANIES = ["Bigfold Staffing"] * 7 + [
    "Bigfold Staffing, Inc.",
    "Bigfold Stafing",
    "Bigfald Stafing LLC",
    "BIGFOLD STAFFING",
    "Tinyco",
    "Tinyca",
    "Inc",
    "Ltd Inc",
    "---",
    "+++",
    "Société Verte",
    "Societé Verte",
    "Lone 😀 Works",
]
RAW_SKILL_TOKENS = [
    "python3",
    "Python",
    "PY",
    "SQL",
    "postgres",
    "MySQL ",
    "aws",
    "gcp",
    "Jira",
    "R",
    "A/B Testing",
    "node.js",
    "k8s",
    "llm",
    "LLMs",
    "rag",
    "hugging face",
    "c++",
    "o'reilly 3d",
    "qualité des données",
    "数据治理",
    "",
    "nan",
]
SKILL_STACKS = [
    ["Python", "Sql", "SQL", "Spark", "Airflow", "Kafka"],
    ["Python", "LLMs", "RAG", "PyTorch", "Hugging Face", "Llms", "Vectors"],
    ["Sql", "Excel", "Tableau", "Power Bi", "Jira", "Qualité"],
    ["Vectors", "Search", "Ranking"],
    ["Ranking", "Auctions"],
]
SENTENCES = [
    "You will keep the nightly loads healthy and fast.",
    "We rely on PostgreSQL; python 3 is a bonus.",
    'Our "lake" lives in C:\\data\\ and is huge,\nreally huge.',
    "Bring pytorch, T-SQL or google cloud platform.",
    "No happy paths: mysqlx, ragged and 2tf are not skills.",
    "Le café ☕ est offert tous les jours.",
    "You explain results plainly to planners and auditors.",
    "Travel stays under ten percent of the year.",
]


def write_tables(data_dir, tables):
    """Write every table in TABLES to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in TABLES.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            table_path(data_dir, name),
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    raw_postings = _generate_raw_postings(rng, 700)
    postings = _generate_archive_postings(rng, 600)
    rules = {**SKILL_RULES, "c++": "C++", "x": "X", "structured query language": "sql"}
    return {
        "raw_postings": raw_postings,
        "archive_postings": postings,
        "archive_skills": _generate_archive_skills(rng, postings),
        "scraped_cards": _generate_scraped_cards(rng, 300),
        "listing_pages": _generate_listing_pages(rng, 90),
        "csv_drops": _generate_csv_drops(rng, raw_postings, 40),
        "skill_rules": [
            {"spelling": spelling, "skill": skill} for spelling, skill in rules.items()
        ],
        "saved_filters": _generate_saved_filters(rng, 25),
        "described_pages": _generate_listing_pages(
            rng, 60, *(_render_card_with_description(rng, row) for row in postings[:6])
        ),
    }


def _random_timestamp(rng):
    """Return a timestamp near a daylight saving transition. Results often tie or are a whole number of days apart."""
    offset = timedelta(hours=rng.choice([-96, -72, -24, -1, 0, 0, 1, 24, 72, 150, 240]))
    return (
        datetime(2025, 3, 9, 2, 30)
        + offset
        + timedelta(microseconds=rng.choice([0, 0, 0, 1, 999_999]))
    )


def _add_noise(rng, value):
    random_value = rng.random()
    if random_value < 0.04:
        return rng.choice([None, "", " ", "nan", "None", f"{NBSP}None", "none"])
    if random_value < 0.12 and value is not None:
        return (
            rng.choice(["", " ", "\t", NBSP])
            + value
            + rng.choice([" ", "\n", "\r\n", WIDE_SPACE])
        )
    return value


def _generate_posting(rng):
    salary_min = rng.choice(
        [None, None, float("nan"), 0.0, 60_000.0, 85_500.5, 120_000.0]
    )
    return {
        "title": rng.choice(TITLES),
        "role_category": rng.choice(ROLES),
        "seniority": rng.choice(SENIORITIES),
        "company": rng.choice(COMPANIES),
        "company_tier": rng.choice(COMPANY_TIERS),
        "industry": rng.choice(["Travel, Leisure", "#1 Retail", None]),
        "location": rng.choice(LOCATIONS),
        "is_remote": rng.choice([True, False, None]),
        "salary_min": salary_min,
        "salary_max": rng.choice(
            [None, salary_min, float("inf"), 90_000.0, 150_000.25]
        ),
        "yoe_min": rng.choice([None, 0, 3]),
        "source": rng.choice(
            ["Board A", "Board A", "Board B", "board b", "Feed C", None]
        ),
        "days_since_posted": rng.choice([None, -2, 0, 7, 8, 30, 31, 90, 91, 170]),
        "growth_trend": rng.choice(
            ["high", "very_high", "explosive", "High", "stable", None]
        ),
    }


def _generate_raw_postings(rng, count):
    rows = []
    for _ in range(count):
        row = _generate_posting(rng) | {
            "job_id": (
                "hot" if rng.random() < 0.33 else f"job-{rng.randrange(400, 1100)}"
            ),
            "remote_type": rng.choice(
                [
                    "Remote",
                    "WFH",
                    "fully remote",
                    "In Office",
                    "onsite",
                    "HYBRID",
                    "Flexible",
                ]
            ),
            "salary_midpoint": rng.choice(
                [str(rng.randrange(40, 330) * 1000)] * 14
                + [
                    "14",
                    "15",
                    "288.5",
                    "300",
                    "-5",
                    "30000",
                    "600001",
                    "1.2e+05",
                    ".5e5",
                    "+80000.",
                    "1e999",
                    "120k",
                ]
                + ["$120,000", "45d", "NaN", "inf", "0x10", "１２００００"]
            ),
            "skills": rng.choice("|,;/").join(
                rng.choices(RAW_SKILL_TOKENS, k=rng.randrange(7))
            ),
            "description_snippet": " ".join(
                rng.sample(SENTENCES[: rng.choice([4, 8])], 4)
            )[: rng.choice([9, 999, 999])],
            "date_posted": rng.choice(
                [(date(2025, 3, 20) - timedelta(rng.randrange(90))).isoformat()] * 16
                + ["2025-03-01"] * 6
                + [
                    "2024-09-23",
                    "2024-09-24",
                    "2024-12-30",
                    "2026-01-01",
                    "1500-01-01",
                    "2025-02-30",
                    "2025-3-1",
                    "soon",
                ]
            ),
        }
        row = {
            name: _add_noise(rng, value) if RAW_COLUMNS[name] == "string" else value
            for name, value in row.items()
        }
        row["scraped_at"] = _random_timestamp(rng) if rng.random() < 0.95 else None
        rows += [row] * rng.choice([1, 1, 1, 1, 2])
    return [
        row | {"seq": seq}
        for row, seq in zip(rows, rng.sample(range(-50, 2**62, 2**50), len(rows)))
    ]


def _generate_archive_postings(rng, count):
    return [
        _generate_posting(rng)
        | {
            "job_id": f"job-{i}",
            "remote_type": rng.choice(
                ["Remote", "Remote", "On-site", "On-site", "Hybrid", "remote", None]
            ),
            "salary_midpoint": rng.choice(
                [
                    None,
                    30_000.0,
                    80_000.0,
                    600_000.0,
                    100_001.0,
                    *[rng.randrange(6_000, 25_000) * 10.0] * 5,
                ]
            ),
            "date_posted": date(2025, 1, 25)
            - timedelta(rng.choice([rng.randrange(180), rng.randrange(60)])),
        }
        for i in range(count)
    ]


def _generate_archive_skills(rng, postings):
    orphans = [
        posting | {"job_id": f"orphan-{i}"} for i, posting in enumerate(postings[:20])
    ]
    rows = []
    for posting in postings + orphans:
        skills = {skill for skill in rng.choice(SKILL_STACKS) if rng.random() < 0.7}
        if rng.random() < 0.05:
            skills.add(
                rng.choice(
                    [
                        "Pyhon",
                        "python",
                        "Pythons",
                        "Pytohn",
                        "Sparc",
                        "Ranklng",
                        "postgres",
                        "Sq",
                    ]
                )
            )
        if rng.random() < 0.01:
            skills |= {f"Tool {i}" for i in rng.sample(range(60), 40)}
        for skill in sorted(skills):
            source_posting = rng.choice(postings) if rng.random() < 0.03 else posting
            rows.append(
                {"job_id": posting["job_id"], "skill": skill}
                | {name: source_posting[name] for name in DENORMALIZED_SKILL_COLUMNS}
            )
    return rows


def _generate_scraped_cards(rng, count):
    salaries = [
        None,
        "$90,000 - $110,000 a year",
        "$52.50 an hour",
        "$95K\N{EN DASH}$120K",
        "Up to $130k a Year",
        "From $40",
        f"$5{NBSP}000 a month",
        "$2,000 - $1,000 a week",
        "$200 - $400",
        "From $1 - $2",
        "$9 a hour",
        "$9 an year",
        "€60.000 pro Jahr",
        "$.5k",
        "$5.",
        "Competitive",
        "",
    ]
    cards = [
        {
            "job_id": f"card-{rng.randrange(250)}",
            "title": rng.choice([*TITLES, "", f"data{WIDE_SPACE}engineer"]),
            "company": rng.choice([*COMPANIES[:12], "Unknown"]),
            "location": rng.choice(LOCATIONS[:-1]),
            "salary_raw": rng.choice(salaries),
            "source": rng.choice(["Board A", "Board B"]),
            "scraped_at": _random_timestamp(rng),
        }
        for _ in range(count)
    ]
    return cards + rng.sample(cards, 30) + cards[:1] * 100


def _render_card_with_description(rng, posting):
    return (
        f'<div class="jobCard"><h2 class="title">{posting["title"].upper()}</h2>'
        f'<span class="company">{posting["company"]}</span><span class="workMode">{rng.choice(["WFH", ""])}</span>'
        '<div class="job-snippet">Bring<li>C++<li>google<!-- or any --> cloud and k8s'
    )


def _generate_listing_pages(rng, count, *extra_fragments):
    fragments = [
        *extra_fragments,
        '<div class="a job_seen_beacon">',
        "<DIV CLASS=jobCard>",
        '<div class="jobCard company">',
        "</div>",
        "</div>",
        '<h2 class="jobTitle">',
        "<a href='/v?a>b' class='title'>",
        '<h2 class="JobTitle">',
        "</h2>",
        "</A>",
        '<span class="companyName">',
        '<div class="companyLocation">',
        '<span class="salary">',
        "</span>",
        "</em>",
        '<span class="compensation"/>',
        '<section class="jobCard">',
        '<div data-class="jobCard">',
        "<p>",
        "<br>",
        '<img alt="a > b" class="title">',
        "Data ",
        f" Engineer{NBSP}",
        "R&amp;D&nbsp;",
        "caf&#233;",
        "1 < 2",
        "\n",
        '<!-- <div class="jobCard"><a class="title">old</a></div> -->',
        "<style>.jobCard > a {}</style>",
        '<script>var card = \'<div class="jobCard"><h2 class="title">x</h2></div>\';</script>',
        "<!DOCTYPE html>",
    ]
    pages = [
        {
            "page_id": 1000 - i,
            "crawl_id": 0 if i % 3 == 0 else rng.randrange(1, 20),
            "page_no": rng.randrange(8),
            "source": rng.choice(["Board A", "Board B"]),
            "url": "https://board.example/jobs",
            "http_status": rng.choice([200] * 12 + [403, 504, None]),
            "fetched_at": _random_timestamp(rng),
            "html": (
                None
                if rng.random() < 0.05
                else "".join(rng.choices(fragments, k=rng.choice([0, 9, *[90] * 9])))
            ),
        }
        for i in range(count)
    ]
    return pages + rng.sample(pages, 10) + pages[1:2] * 40


def _generate_csv_drops(rng, raw_postings, count):
    bodies = [
        "",
        "\n\r\n",
        "job_id,title",
        '"job_id,title\n1,2\n',
        'title,title,job_id\n""\na"b,"c"d,"e"f"\n,,\n,,,\nx\ry\n',
    ]
    while len(bodies) < count:
        header = [
            *rng.sample(list(RAW_COLUMNS), rng.choice([5, 26, 27, 27])),
            *rng.choice([[], ["Extra", "é"]]),
        ]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator="\r\n",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for row in rng.sample(raw_postings, rng.randrange(8)):
            fields = [_format_csv_field(rng, row.get(name)) for name in header]
            writer.writerow(
                rng.choice([fields] * 6 + [fields[:3], [*fields, "surplus"], []])
            )
        body = buffer.getvalue().replace("\r\n", rng.choice(["\n", "\r\n"]))
        bodies.append(
            rng.choice(["", "", "\N{ZERO WIDTH NO-BREAK SPACE}"])
            + body
            + rng.choice(["", "", 'a,"cut\noff'])
        )
    bodies += rng.choices(bodies, k=6) + bodies[7:8] * 22
    rng.shuffle(bodies)
    return [
        {
            "file_id": 3 * i,
            "file_name": "postings.csv",
            "delivered_at": _random_timestamp(rng),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]


def _format_csv_field(rng, value):
    if rng.random() < 0.15:
        edge_case_values = [
            "N/A",
            "null",
            " NA",
            "3.0",
            "3.5",
            "3+",
            " 1e3 ",
            "1e10",
            "maybe",
            " TRUE",
            "2025-01-01T24:00:00",
        ]
        return rng.choice(edge_case_values)
    return value.isoformat() if isinstance(value, datetime) else value


def _generate_saved_filters(rng, count):
    def sample_filter_values(options):
        return rng.choice(
            [
                None,
                [],
                [None],
                rng.choices([*options, "Nothing", None], k=rng.randrange(1, 4)),
            ]
        )

    return [
        {
            "filter_id": filter_id,
            "role_categories": sample_filter_values(ROLES),
            "seniorities": sample_filter_values(SENIORITIES),
            "remote_types": sample_filter_values(["Remote", "On-site", "remote"]),
            "company_tiers": sample_filter_values(COMPANY_TIERS),
        }
        for filter_id in range(count)
    ]
