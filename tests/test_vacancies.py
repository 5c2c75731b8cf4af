from collections import Counter
from datetime import date, datetime

from jobloom.cleaning.sql import CLEAN_SALARIES, PARSE_SKILLS, STANDARDIZE_POSTINGS
from jobloom.plans import queries, vacancy_job
from tests import brute_force
from tests.support import assert_same_rows, connect_duckdb, values

LATEST_POSTING_COLUMNS = (
    "job_id",
    "title",
    "company",
    "location",
    "role_category",
    "seniority",
    "remote_type",
    "pay",
)
OBSERVATIONS_QUERY = f"""
SELECT * FROM ({STANDARDIZE_POSTINGS}) JOIN ({PARSE_SKILLS}) USING (seq)
JOIN (SELECT seq, salary_midpoint AS pay FROM ({CLEAN_SALARIES})) USING (seq)
JOIN (SELECT seq, scraped_at FROM raw_postings) USING (seq)
ORDER BY scraped_at DESC NULLS LAST, seq DESC
"""


def master_record(latest_first):
    def non_null_values(column):
        return [row[column] for row in latest_first if row[column] is not None]

    return (
        min(non_null_values("seq")),
        *(
            next(iter(non_null_values(column)), None)
            for column in LATEST_POSTING_COLUMNS
        ),
        min(non_null_values("date_posted"), default=None),
        min(non_null_values("scraped_at"), default=None),
        max(non_null_values("scraped_at"), default=None),
        sorted(set().union(*non_null_values("skills_list"))),
        sorted(set(non_null_values("source"))),
        len(latest_first),
        len(set(non_null_values("job_id"))),
    )


def test_master_records_match_brute_force_cluster_merge(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        observations = connection.sql(OBSERVATIONS_QUERY)
        rows = [dict(zip(observations.columns, row)) for row in observations.fetchall()]
    name_counts = Counter(row["company"] for row in rows if row["company"])
    aliases = brute_force.cluster_names(name_counts)
    match_keys = []
    for row in rows:
        row["company"] = row["company"] and min(
            aliases[row["company"]], key=lambda name: (-name_counts[name], name)
        )
        listing_key = (
            row[column] and row[column].lower()
            for column in ("title", "company", "location")
        )
        match_keys.append((row["seq"], row["job_id"], row["date_posted"], *listing_key))
    clusters = brute_force.cluster_postings(match_keys)
    vacancies = brute_force.group_by(rows, lambda row: min(clusters[row["seq"]]))
    assert_same_rows(
        values(queries.build_vacancy_master(spark, data_dir)),
        map(master_record, vacancies.values()),
    )


def test_vacancy_is_resolved_across_job_ids_and_company_name_variants(spark, tmp_path):
    # Synthetic observations in a file that omits several columns of the raw schema.
    (tmp_path / "raw.csv").write_text(
        "seq,job_id,title,company,location,date_posted,salary_midpoint,skills,source,scraped_at\n"
        "1,a,Analyst,Northwind,Oakby,2025-03-02,50,py,Board,2025-03-03T08:00:00\n"
        "2,b,ANALYST,Nortwind Inc,Oakby,2025-03-02,,k8s,Feed,2025-03-04T08:00:00\n"
        "3,b,Old title,Northwind,,2025-03-01,90000,py,,\n"
        "4,,Analyst,,Oakby,2025-03-02,,,,\n"
    )
    master_df = vacancy_job.run_vacancy_master(
        spark, str(tmp_path / "raw.csv"), str(tmp_path)
    )
    dates = date(2025, 3, 1), datetime(2025, 3, 3, 8), datetime(2025, 3, 4, 8)
    assert values(master_df.drop("role_category", "seniority", "remote_type")) == [
        (
            1,
            "b",
            "ANALYST",
            "Northwind",
            "Oakby",
            104_000,
            *dates,
            ["Kubernetes", "Python"],
            ["Board", "Feed"],
            3,
            2,
        ),
        (
            4,
            None,
            "Analyst",
            None,
            "Oakby",
            None,
            date(2025, 3, 2),
            None,
            None,
            [],
            [],
            1,
            0,
        ),
    ]
    assert values(spark.read.parquet(str(tmp_path / vacancy_job.MEMBERS_TABLE))) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
    ]
