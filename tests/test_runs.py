"""Tests for the CSV delivery run and the archive refresh."""

import json
from collections import Counter
from datetime import date, datetime

import pytest

from jobloom.cleaning.sql import CLEAN_POSTINGS
from jobloom.cleaning.steps import CleaningOptions
from jobloom.collection.drops import validate_csv_files
from jobloom.plans import cleaning_job, delivery_run, insights_job, queries
from jobloom.plans.archive_jobs import Archive
from jobloom.plans.refresh_run import run_refresh
from jobloom.rules import DELIVERED_DATE_FORMATS, SNAPSHOT_TIME
from jobloom.schemas import CSV_DROPS, RAW_COLUMNS
from jobloom.sources.tables import read_table, table_path
from tests import brute_force
from tests.odd_tables import read_rows, write_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    failing_on_call,
    make_df,
    values,
)

OPTIONS = CleaningOptions(SNAPSHOT_TIME, further_date_formats=DELIVERED_DATE_FORMATS)


def to_iso_date(text):
    for pattern in ("%Y-%m-%d", "%m/%d/%Y", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S"):
        try:
            parsed = datetime.strptime((text or "").strip(), pattern)
        except ValueError:
            continue
        if parsed.strftime(pattern) == text.strip():
            return parsed.date().isoformat()
    return None


def test_every_delivered_record_has_an_outcome(spark, tmp_path):
    # Two synthetic CSV files, each with a deliberately malformed record.
    header = "job_id,title,company,role_category,date_posted,skills,salary_midpoint\n"
    bodies = {
        7: header
        + 'a,Again,C,R,2025-03-01,py,1\nd,"cut off\ne,V,C,R,2025-03-01,py,1\n',
        3: header
        + "a,T,C,R,03/01/2025,py,50\nb,T,C,R,,py,1,surplus\nc,U,C,R,yesterday,py,9999999\n",
    }
    files_df = make_df(
        spark,
        CSV_DROPS,
        [{"file_id": file_id, "body": body} for file_id, body in bodies.items()],
    )
    outcomes = delivery_run.run_delivery(files_df, str(tmp_path), OPTIONS)
    assert values(
        outcomes, *outcomes.columns[:6], "date_posted", "salary_midpoint"
    ) == [
        (3, 1, "kept", [], True, False, date(2025, 3, 1), 104_000.0),
        (3, 2, "malformed", None, None, None, None, None),
        (3, 3, "invalid", ["bad_date"], False, True, None, None),
        (7, 1, "duplicate", None, None, None, None, None),
        (7, 2, "malformed", None, None, None, None, None),
    ]
    audit = json.loads((tmp_path / cleaning_job.REPORT_FILE).read_text())
    assert (
        audit["malformed_records"] == 2
        and audit["quality_counters"]["outliers_nulled"] == 1
    )
    invalid_df = spark.read.parquet(str(tmp_path / delivery_run.INVALID_TABLE))
    assert values(invalid_df, "file_id", "record_no", "date_posted", "reasons") == [
        (3, 3, "yesterday", ["bad_date"])
    ]
    report = json.loads((tmp_path / insights_job.REPORT_FILE).read_text())
    assert (
        report["total_jobs_analyzed"] == 1
        and "Python" in report["insights"]["top_skills"]["insight"]
    )


def test_delivery_output_matches_reference_cleaning_sql(spark, medium_dir, tmp_path):
    loaded = sorted(
        brute_force.load_csv_records(read_rows(medium_dir, "csv_drops")),
        key=lambda record: record[:2],
    )
    raw = [
        {"seq": seq, **dict(zip(RAW_COLUMNS, record[2:]))}
        for seq, record in enumerate(loaded)
    ]
    # Pad the normalised dates to keep them distinct, so the SQL query finds no additional duplicates.
    deduplicated = [
        row | {"date_posted": f"{to_iso_date(row['date_posted'])}{' ' * row['seq']}"}
        for row in brute_force.deduplicate_keep_first(raw)
    ]
    data_dir = write_tables(
        tmp_path,
        {
            "raw_postings": deduplicated,
            "skill_rules": read_rows(medium_dir, "skill_rules"),
        },
    )
    outcomes = queries.csv_delivery_run(spark, medium_dir)
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(
            f"SELECT seq, {', '.join(outcomes.columns[6:])} FROM ({CLEAN_POSTINGS})"
        ).fetchall()
    actual = values(outcomes)
    assert_same_rows(
        [row[:2] + row[6:] for row in actual if row[2] == "kept"],
        [(*loaded[seq][:2], *rest) for seq, *rest in expected],
    )
    record_counts = values(
        validate_csv_files(read_table(spark, medium_dir, "csv_drops")),
        "file_id",
        "records",
    )
    assert Counter(row[0] for row in actual) == Counter(dict(record_counts))


def test_refresh_retried_after_modifying_archive_compares_against_original_state(
    spark, tmp_path
):
    posting = {"company": "C", "role_category": "Data"}
    existing = [
        posting | {"job_id": job, "title": job, "date_posted": date(2024, 8, 1)}
        for job in ("gone", "renewed")
    ]
    incoming = [
        posting | {"seq": len(job), "job_id": job, "title": job}
        for job in ("renewed", "new")
    ]
    tables = {
        "archive_postings": existing,
        "archive_skills": [row | {"skill": "Cobol"} for row in existing],
        "raw_postings": [
            row | {"date_posted": "2025-03-20", "skills": "py;k8s"} for row in incoming
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    archive = Archive(spark, str(tmp_path / "archive"), seed_dir=data_dir)

    def refresh(table="raw_postings"):
        return run_refresh(
            spark, table_path(data_dir, table), archive, str(tmp_path / "out"), OPTIONS
        )

    with pytest.raises(ValueError, match="role_category"):
        refresh("scraped_cards")
    assert archive.version() == 0
    with failing_on_call(Archive, "upsert", 1):
        refresh()
    result = refresh()
    assert result.changes == {"inserted": 1, "updated": 1, "expired": 1}
    assert {
        ("top_skills", "top", "Cobol", 2, "Kubernetes", 2),
        ("run", "skill_rows", None, 2, None, 4),
    } <= set(values(result.movements(spark)))
    assert values(archive.tables().postings, "job_id", "days_since_posted") == [
        ("new", 2),
        ("renewed", 2),
    ]
