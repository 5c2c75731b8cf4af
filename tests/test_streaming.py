from datetime import datetime, timedelta

import pytest

from jobloom.cleaning.steps import load_cleaning_options
from jobloom.collection import drops
from jobloom.collection.pages import extract_job_cards
from jobloom.schemas import SCRAPED_CARDS, TABLES
from jobloom.sources.batches import AppendTable
from jobloom.sources.partitions import PartitionedTable
from jobloom.sources.tables import read_table
from jobloom.streaming import queries, sql
from jobloom.streaming.backfill import backfill
from jobloom.streaming.cards import CardMatchingJob, ListingSessionsJob
from jobloom.streaming.collection import CardExtractionJob, CsvIngestionJob
from jobloom.streaming.market import HiringVelocityJob, SalaryAlertsJob, SkillDemandJob
from jobloom.streaming.postings import (
    DeduplicationJob,
    LatestPostingsJob,
    RowCleaningJob,
)
from tests import brute_force
from tests.odd_tables import read_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    failing_on_call,
    opened_folders,
    make_df,
    values,
)

APPEND = (AppendTable, "rewrite")
OVERWRITE = (PartitionedTable, "overwrite")


def run_backfill_with_failure(job, data_dir, tables, write_method=APPEND):
    """Backfill in two batches. The second fails after its first ``write_method`` call, pre-commit, and is retried."""
    original_catch_up, calls = job.catch_up, []

    def catch_up_with_failure():
        calls.append(None)
        if len(calls) == 2:
            with failing_on_call(*write_method, 1):
                original_catch_up()
        original_catch_up()

    job.catch_up = catch_up_with_failure
    return backfill(
        job,
        {name: read_table(job.spark, data_dir, name) for name in tables},
        deliveries=2,
    )


def deduplicate_by_body(csv_drops):
    return list(
        {
            drop["body"]: drop
            for drop in sorted(csv_drops, key=lambda drop: -drop["file_id"])
        }.values()
    )


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "inbox"), str(tmp_path / "job")


@pytest.mark.parametrize(
    "job_type, tables, write, statement",
    [
        (DeduplicationJob, ["raw_postings"], APPEND, sql.STREAM_DEDUP_POSTINGS),
        (RowCleaningJob, ["raw_postings"], APPEND, sql.STREAM_CLEAN_POSTINGS),
        (LatestPostingsJob, ["raw_postings"], OVERWRITE, sql.STREAM_LATEST_POSTINGS),
        (
            HiringVelocityJob,
            ["archive_postings"],
            OVERWRITE,
            sql.STREAM_HIRING_VELOCITY,
        ),
        (SkillDemandJob, ["raw_postings"], OVERWRITE, sql.STREAM_SKILL_DEMAND),
        (SalaryAlertsJob, ["raw_postings"], APPEND, sql.STREAM_SALARY_ALERTS),
        (
            CardMatchingJob,
            ["scraped_cards", "raw_postings"],
            OVERWRITE,
            sql.STREAM_CARD_MATCHES,
        ),
        (ListingSessionsJob, ["scraped_cards"], OVERWRITE, sql.STREAM_LISTING_SESSIONS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_batch_retry_is_idempotent(
    spark, odd_dir, folders, job_type, tables, write, statement
):
    extra_args = {
        RowCleaningJob: [load_cleaning_options(spark, odd_dir)],
        SkillDemandJob: [read_table(spark, odd_dir, "skill_rules")],
        SalaryAlertsJob: [read_table(spark, odd_dir, "archive_postings")],
    }
    result_df = run_backfill_with_failure(
        job_type(spark, *folders, *extra_args.get(job_type, [])), odd_dir, tables, write
    )
    with connect_duckdb(odd_dir) as connection:
        expected = connection.sql(statement)
        assert_same_rows(values(result_df, *expected.columns), expected.fetchall())


def test_streaming_card_extraction_matches_batch_job(spark, medium_dir):
    expected_df = extract_job_cards(read_table(spark, medium_dir, "listing_pages"))
    assert values(queries.stream_extract_cards(spark, medium_dir)) == values(
        expected_df
    )


def test_redelivered_pages_do_not_create_duplicate_cards(spark, odd_dir, folders):
    job = CardExtractionJob(spark, *folders)
    pages_df = read_table(spark, odd_dir, "listing_pages")
    run_backfill_with_failure(job, odd_dir, ["listing_pages"])
    pages_df.write.parquet(f"{job.inbox}/listing_pages/again")
    job.catch_up()
    assert len(job.cards.batches()) == 3 and values(job.read()) == values(
        extract_job_cards(pages_df)
    )


def test_streaming_csv_ingestion_deduplicates_files_by_content(spark, medium_dir):
    expected = brute_force.load_csv_records(
        deduplicate_by_body(read_rows(medium_dir, "csv_drops"))
    )
    assert_same_rows(values(queries.stream_load_csv_drops(spark, medium_dir)), expected)


def test_csv_ingestion_recovers_records_and_quarantine_after_failure(
    spark, odd, odd_dir, folders
):
    job = CsvIngestionJob(spark, *folders)
    unique_drops = deduplicate_by_body(odd["csv_drops"])
    loaded_df = run_backfill_with_failure(job, odd_dir, ["csv_drops"])
    assert_same_rows(values(loaded_df), brute_force.load_csv_records(unique_drops))
    malformed_df = drops.malformed_records(
        drops.split_records(
            make_df(spark, {"file_id": "bigint", "body": "string"}, unique_drops)
        )
    )
    assert values(job.quarantine.read()) == values(malformed_df) != []


def test_late_card_merges_two_sessions_in_running_query(spark, folders):
    def process_cards(*hours):
        listing = {
            "job_id": "a",
            "title": "",
            "company": "Unknown",
            "location": "Oakby",
        }
        cards = [
            listing
            | {"source": f"Board {hour}", "scraped_at": start + timedelta(hours=hour)}
            for hour in hours
        ]
        make_df(spark, SCRAPED_CARDS, cards).coalesce(1).write.mode("append").parquet(
            f"{job.inbox}/scraped_cards"
        )
        query.processAllAvailable()
        return values(job.read(), "sightings", "sources")

    job = ListingSessionsJob(spark, *folders)
    start = datetime(2025, 3, 7)
    query = job.start(processingTime="200 milliseconds")
    try:
        assert process_cards(0, 144) == [(1, 1), (1, 1)]
        assert process_cards(72, 0) == [(3, 3)]
    finally:
        query.stop()


def test_late_card_rewrites_only_sessions_within_session_gap(spark, folders):
    def store_cards(batch_id, *days):
        listing = {
            "job_id": "a",
            "title": "",
            "company": "Unknown",
            "location": "Oakby",
            "source": "Board",
        }
        timestamps = [datetime(2025, 1, day) for day in days]
        cards = [listing | {"scraped_at": ts, "day": ts.date()} for ts in timestamps]
        job.store(make_df(spark, SCRAPED_CARDS | {"day": "date"}, cards), batch_id)

    job = ListingSessionsJob(spark, *folders)
    store_cards(0, 1, 7, 10, 13, 16, 19, 25, 31)
    unaffected_files = job.sessions.read(["2025-01-25"]).inputFiles()
    store_cards(1, 4)
    store_cards(2, 12, 30)
    sessions = values(job.read(), "first_seen", "last_seen", "sightings")
    assert [(first.day, last.day, count) for first, last, count in sessions] == [
        (1, 19, 8),
        (25, 25, 1),
        (30, 31, 2),
    ]
    assert job.sessions.read(["2025-01-25"]).inputFiles() == unaffected_files != []


def process_batch(job, table_name, rows):
    """Append rows to the job's input directory, process them, and return the micro-batch's progress."""
    make_df(job.spark, TABLES[table_name], rows).coalesce(1).write.mode(
        "append"
    ).parquet(f"{job.inbox}/{table_name}")
    query = job.start(availableNow=True)
    query.awaitTermination()
    return query.recentProgress[0]


def test_deduplication_tracks_seen_keys_in_state_store(spark, folders):
    job = DeduplicationJob(spark, *folders)
    initial_rows = [{"seq": i, "job_id": f"j{i}", "title": f"T{i}"} for i in range(300)]
    process_batch(job, "raw_postings", initial_rows[::-1])
    # A redelivered row, a duplicate job ID, a duplicate listing, and a listing previously seen only in a dropped row.
    new_rows = [
        (5, "j5", "T5"),
        (300, "j5", "New"),
        (301, "a", "T7"),
        (302, "b", "New"),
    ]
    progress = process_batch(
        job, "raw_postings", [dict(zip(initial_rows[0], row)) for row in new_rows]
    )
    assert values(job.read(), "seq") == [(seq,) for seq in (*range(300), 302)]
    state_metrics = sorted(
        (operator.numRowsTotal, operator.numRowsUpdated)
        for operator in progress.stateOperators
    )
    assert state_metrics == [(301, 2), (302, 3)]
    assert all(spark.conf.get(key) != value for key, value in job.settings.items())


@pytest.mark.parametrize(
    "batches, passed",
    [
        ([[(1, "a", "T"), (1, "a", "T"), (2, "b", "U")]], [1, 2]),
        ([[(10, "a", "T")], [(1, "a", "U"), (2, "b", "T"), (3, "c", "U")]], [3, 10]),
    ],
    ids=["sent-twice-in-one-batch", "lower-seq-arrives-late"],
)
def test_deduplication_emits_each_id_and_listing_at_most_once(
    spark, folders, batches, passed
):
    job = DeduplicationJob(spark, *folders)
    for rows in batches:
        process_batch(
            job,
            "raw_postings",
            [dict(zip(("seq", "job_id", "title"), row)) for row in rows],
        )
    assert values(job.read(), "seq") == [(seq,) for seq in passed]


@pytest.mark.parametrize(
    "job_type, most",
    [(LatestPostingsJob, 1), (SkillDemandJob, 7), (CardMatchingJob, 4)],
)
def test_late_row_reads_only_affected_partitions(spark, folders, job_type, most):
    def make_observation(seq, day):
        listing = {"title": "T", "company": "C", "location": "Oakby", "skills": "py"}
        return listing | {
            "seq": seq,
            "job_id": f"j{day}",
            "scraped_at": datetime(2025, 1, day),
        }

    job = job_type(spark, *folders)
    process_batch(
        job, "raw_postings", [make_observation(day, day) for day in range(1, 31)]
    )
    with opened_folders(PartitionedTable, "read") as partitions_read:
        process_batch(job, "raw_postings", [make_observation(99, 10)])
    assert list(map(len, partitions_read)) == [most]


def test_latest_postings_table_is_rebucketed_despite_failure(spark, odd_dir, folders):
    job = LatestPostingsJob(spark, *folders, bucket_bytes=1)
    latest_df = run_backfill_with_failure(job, odd_dir, ["raw_postings"], OVERWRITE)
    assert_matches_sql(latest_df, sql.STREAM_LATEST_POSTINGS, odd_dir)
    assert len(job.latest.partitions()) == 32


def test_backlog_is_processed_in_bounded_micro_batches(spark, odd_dir, folders):
    job = HiringVelocityJob(spark, *folders).in_batches_of(1)
    read_table(spark, odd_dir, "archive_postings").repartition(3).write.parquet(
        f"{job.inbox}/archive_postings/backlog"
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    assert_matches_sql(job.read(), sql.STREAM_HIRING_VELOCITY, odd_dir)
