import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from jobloom.archive import upkeep
from jobloom.plans import archive_jobs
from jobloom.plans.archive_jobs import Archive
from jobloom.rules import SNAPSHOT_TIME
from jobloom.schemas import CLEANED_POSTINGS
from tests.odd_tables import write_tables
from tests.support import failing_on_call, opened_folders, make_df, values

OLD, KEPT = date(2024, 9, 23), date(2024, 9, 24)
SEED_TABLES = {
    "archive_postings": [
        {"job_id": "old", "title": "Old", "date_posted": OLD},
        {"job_id": "kept", "title": "Kept", "date_posted": KEPT},
    ],
    "archive_skills": [
        {"job_id": "old", "skill": "Go", "date_posted": KEPT},
        {"job_id": "kept", "skill": "Go", "date_posted": OLD},
        {"job_id": "old orphan", "skill": "Go", "date_posted": OLD},
        {"job_id": "kept orphan", "skill": "Go", "date_posted": KEPT},
    ],
}
INCOMING_POSTINGS = [
    {"seq": 2, "job_id": "old", "title": "Second", "skills_list": ["Rust"]},
    {"seq": 1, "job_id": "old", "title": None, "skills_list": ["Python", "SQL"]},
    {"seq": 3, "job_id": "old orphan", "title": "Found", "skills_list": ["Git"]},
    {"seq": 4, "job_id": None, "title": "Unkeyed", "skills_list": ["Git"]},
]


def make_seeded_archive(spark, tmp_path):
    return Archive(
        spark, str(tmp_path / "archive"), seed_dir=write_tables(tmp_path, SEED_TABLES)
    )


def read_archive_contents(archive):
    postings_df, skills_df = archive.tables()
    return values(postings_df, "job_id", "title"), values(skills_df, "job_id", "skill")


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    archive = make_seeded_archive(spark, tmp_path)
    incoming_df = make_df(spark, CLEANED_POSTINGS, INCOMING_POSTINGS)
    initial_contents = read_archive_contents(archive)
    with failing_on_call(archive_jobs, "write_table", 2):
        archive.upsert(incoming_df)
    assert read_archive_contents(archive) == initial_contents

    expected = (
        [("kept", "Kept"), ("old", None), ("old orphan", "Found")],
        [
            ("kept", "Go"),
            ("kept orphan", "Go"),
            ("old", "Python"),
            ("old", "SQL"),
            ("old orphan", "Git"),
        ],
    )
    assert values(archive.upsert(incoming_df)) == [
        ("old", "updated"),
        ("old orphan", "inserted"),
    ]
    assert read_archive_contents(archive) == expected
    assert values(
        spark.read.parquet(f"{archive.version_dir(1)}/{archive_jobs.UNKEYED_TABLE}"),
        "title",
    ) == [("Unkeyed",)]
    archive.upsert(incoming_df)
    assert read_archive_contents(archive) == expected


def test_full_upsert_returns_stored_rows_with_null_and_duplicate_ids(spark, tmp_path):
    edge_rows = [
        {"job_id": job_id, "skill": "Go", "date_posted": KEPT}
        for job_id in (None, "", "old", "twice", "twice")
    ]
    seed_dir = write_tables(
        tmp_path, {name: rows + edge_rows for name, rows in SEED_TABLES.items()}
    )
    full_archive, default_archive = (
        Archive(spark, str(tmp_path / name), seed_dir) for name in ("full", "plain")
    )
    rows_without_skills = [
        {"seq": 5, "job_id": "no list"},
        {"seq": 6, "job_id": "", "skills_list": []},
    ]
    update_rows = [
        {
            "seq": 7,
            "job_id": "old",
            "date_posted": date(2025, 3, 5),
            "skills_list": ["Go", None],
        }
    ]
    for rows in (INCOMING_POSTINGS + rows_without_skills * 2, update_rows, []):
        incoming_df = make_df(spark, CLEANED_POSTINGS, rows)
        merged_df = full_archive.upsert(incoming_df, in_full=True)
        actions_df = default_archive.upsert(incoming_df)
        postings_df, skills_df = default_archive.tables()
        expected_df = upkeep.with_skill_row_count(
            postings_df.join(actions_df, "job_id", "left").fillna("kept", ["action"]),
            skills_df,
        )
        assert (merged_df.dtypes, values(merged_df)) == (
            expected_df.dtypes,
            values(expected_df),
        )
        assert list(map(values, full_archive.tables())) == [
            values(postings_df),
            values(skills_df),
        ]
    with pytest.raises(ValueError, match="in_full"):
        full_archive.upsert(incoming_df, SNAPSHOT_TIME, in_full=True)


def test_upsert_into_empty_archive(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.upsert(make_df(spark, CLEANED_POSTINGS, INCOMING_POSTINGS))
    assert (
        archive.tables().postings.count() == 2
        and upkeep.find_inconsistencies(archive.tables()).isEmpty()
    )


def test_expiry_cascades_to_skills_and_expires_orphans_by_own_date(spark, tmp_path):
    archive = make_seeded_archive(spark, tmp_path)
    assert archive.expire(SNAPSHOT_TIME) == {
        "postings_removed": 1,
        "skill_rows_removed": 2,
    }
    report = json.loads(
        (tmp_path / "archive" / "version-1" / archive_jobs.EXPIRY_REPORT).read_text()
    )
    assert report["skill_rows_removed"] == 2
    assert archive.expire(SNAPSHOT_TIME) == {
        "postings_removed": 0,
        "skill_rows_removed": 0,
    }
    assert read_archive_contents(archive) == (
        [("kept", "Kept")],
        [("kept", "Go"), ("kept orphan", "Go")],
    )
    assert values(archive.tables().postings, "days_since_posted") == [(179,)]


def test_only_changed_partitions_are_fully_read_and_rewritten(spark, tmp_path):
    def get_written_partitions(version):
        return {
            f"{path.parent.name}/{path.name}"
            for path in Path(archive.version_dir(version)).glob("*/year_month=*")
        }

    def partition_paths(*months):
        return {
            f"archive_{name}/year_month={month}"
            for name in ("postings", "skills")
            for month in months
        }

    def upsert(**dates_by_id):
        rows = [
            {"job_id": job_id, "date_posted": day, "skills_list": ["Go"]}
            for job_id, day in dates_by_id.items()
        ]
        archive.upsert(make_df(spark, CLEANED_POSTINGS, rows))

    archive = Archive(spark, str(tmp_path))
    upsert(stays=date(2025, 1, 5), moves=date(2025, 2, 5))
    with opened_folders(Archive, "_read") as scans:
        upsert(moves=date(2025, 3, 5))
    # The first two scans look up the incoming IDs; the rest read the partitions being rewritten.
    assert {
        folder.partition("version-1/")[2] for scan in scans[2:] for folder in scan
    } == partition_paths("2025-02")
    assert get_written_partitions(2) == partition_paths("2025-03")
    for df in archive.tables():
        assert values(df, "job_id", "date_posted") == [
            ("moves", date(2025, 3, 5)),
            ("stays", date(2025, 1, 5)),
        ]
    assert set(archive.superseded(keep=1)) == {
        f"{archive.version_dir(1)}/{name}" for name in partition_paths("2025-02")
    }

    upsert(goes=KEPT, lasts=KEPT + timedelta(1))
    archive.expire(SNAPSHOT_TIME)
    archive.expire(SNAPSHOT_TIME + timedelta(1))
    assert not get_written_partitions(4) and get_written_partitions(
        5
    ) == partition_paths("2024-09")
    assert values(archive.tables(4).postings, "days_since_posted") == [
        (17,),
        (76,),
        (178,),
        (179,),
    ]
    upsert(ageless=date(2025, 3, 6))
    assert values(archive.tables().postings, "days_since_posted") == [
        (None,),
        (18,),
        (77,),
        (179,),
    ]
