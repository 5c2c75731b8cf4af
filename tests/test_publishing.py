"""Tests for atomic publishing of both datasets, the pre-publish quality gate and row count reconciliation."""

import json

import pytest

from jobloom.cleaning.gates import drift
from jobloom.cleaning.steps import CleaningOptions
from jobloom.plans import cleaning_job, gated_run, insights_job, market_run
from jobloom.rules import SNAPSHOT_TIME
from jobloom.schemas import ARCHIVE_POSTINGS, ARCHIVE_SKILLS
from jobloom.sources import postings
from jobloom.sources.csv_records import MalformedCsvError
from jobloom.sources.releases import ReleaseStore
from jobloom.sources.tables import ArchiveTables, create_local_df
from tests.support import failing_on_call, make_df, values

OPTIONS = CleaningOptions(SNAPSHOT_TIME)


def write_raw_csv(path, count, role="Data", day="2025-03-01"):
    """Write synthetic postings with mixed line endings: CRLF for the header and first 10% of rows, LF for the rest."""
    lines = [
        f"job{n},Title {n},Acme,{role},{day},py" + "\r" * (10 * n < count)
        for n in range(count)
    ]
    path.write_bytes(
        "\n".join(
            ["job_id,title,company,role_category,date_posted,skills\r", *lines]
        ).encode()
    )
    return str(path)


def read_output_json(output_dir, filename):
    return json.loads((output_dir / filename).read_text())


def make_archive_tables(spark, job_id):
    posting = {"job_id": job_id, "role_category": "Data", "skill": "Python"}
    return ArchiveTables(
        *(
            make_df(spark, columns, [posting])
            for columns in (ARCHIVE_POSTINGS, ARCHIVE_SKILLS)
        )
    )


def read_published_ids(spark, output_dir):
    return [
        [job_id for job_id, in values(df, "job_id")]
        for df in postings.read_curated(spark, str(output_dir))
    ]


def test_failure_between_writes_preserves_previous_release(spark, tmp_path):
    first_release = postings.publish_curated(
        *make_archive_tables(spark, "old"), str(tmp_path)
    )
    with failing_on_call(postings, "write_csv", 1):
        postings.publish_curated(*make_archive_tables(spark, "lost"), str(tmp_path))
    assert read_published_ids(spark, tmp_path) == [["old"], ["old"]]
    postings.publish_curated(*make_archive_tables(spark, "new"), str(tmp_path))
    assert read_published_ids(spark, tmp_path) == [["new"], ["new"]]
    assert list(
        map(
            postings.CuratedPaths.within,
            ReleaseStore(spark, str(tmp_path)).superseded(keep=1),
        )
    ) == [first_release]


def test_release_is_replaced_only_when_quality_gate_passes(spark, tmp_path):
    def run(path):
        return gated_run.run_gated_publication(
            path, make_archive_tables(spark, "archived"), str(output_dir), OPTIONS
        )

    output_dir = tmp_path / "out"
    assert run(write_raw_csv(tmp_path / "sound.csv", 1)).failed == []
    assert run(write_raw_csv(tmp_path / "drifted.csv", 3, role="Sales")).failed == [
        "drift:role_category"
    ]
    status = read_output_json(output_dir, market_run.STATUS_FILE)
    assert (status["state"], status["failed_checks"]) == (
        "held_back",
        ["drift:role_category"],
    )
    assert len(read_output_json(output_dir, gated_run.CHECKS_FILE)["checks"]) == 15
    assert (
        read_output_json(output_dir, cleaning_job.REPORT_FILE)["records_scanned"] == 3
    )

    assert len(run(write_raw_csv(tmp_path / "empty.csv", 0)).failed) == 7
    with pytest.raises(MalformedCsvError, match="torn.csv"):
        run(write_raw_csv(tmp_path / "torn.csv", 3, role='"Data'))
    assert read_published_ids(spark, output_dir) == [["job0"], ["job0"]]


def test_drift_treats_null_as_category_and_is_none_for_empty_baseline(spark):
    current_df = create_local_df(
        spark, [("a",), ("a",), ("A",), (None,)], "kind string"
    )
    baseline_df = create_local_df(
        spark, [("a", "x"), (None, None)], "kind string, lost string"
    )
    assert drift(current_df, baseline_df, ["kind", "lost"]) == {
        "kind": 0.25,
        "lost": 0.5,
    }
    assert drift(current_df, baseline_df.limit(0), ["kind"]) == {"kind": None}


def test_run_processes_every_record_with_mixed_line_endings(spark, tmp_path):
    run = market_run.run_market(
        spark, write_raw_csv(tmp_path / "raw.csv", 1000), str(tmp_path), OPTIONS
    )
    assert run.counts == {"raw_rows": 1000, "cleaned_rows": 1000, "skill_rows": 1000}
    assert (
        read_output_json(tmp_path, market_run.STATUS_FILE).items()
        >= {"state": "finished", "warnings": []}.items()
    )
    report = insights_job.run_insights(
        spark, str(tmp_path / "raw.csv"), None, str(tmp_path / "direct.json")
    )
    assert report.total_jobs == 1000


@pytest.mark.parametrize(
    "lossy, named",
    [("scan_raw", "raw.csv"), ("write_by_month", cleaning_job.POSTINGS_TABLE)],
)
def test_run_fails_on_row_count_mismatch(spark, tmp_path, monkeypatch, lossy, named):
    def drop_one_row(*args, original=getattr(cleaning_job, lossy)):
        result = original(*args)
        predicate = "job_id != 'job1'"
        return (
            result._replace(rows=result.rows.filter(predicate))
            if lossy == "scan_raw"
            else result.filter(predicate)
        )

    monkeypatch.setattr(cleaning_job, lossy, drop_one_row)
    with pytest.raises(
        cleaning_job.RowCountMismatchError, match=f"{named} should have 3 rows, but 2"
    ):
        market_run.run_market(
            spark,
            write_raw_csv(tmp_path / "raw.csv", 3),
            str(tmp_path),
            OPTIONS,
            csv=True,
        )
    assert read_output_json(tmp_path, market_run.STATUS_FILE)["state"] == "running"
    assert ReleaseStore(spark, str(tmp_path)).current() is None


def test_warning_suggests_date_format_option_when_most_dates_are_rejected(
    spark, tmp_path, caplog
):
    cleaning_job.run_cleaning(
        spark,
        write_raw_csv(tmp_path / "raw.csv", 2, day="03/01/2025"),
        str(tmp_path),
        OPTIONS,
    )
    (warning,) = read_output_json(tmp_path, cleaning_job.REPORT_FILE)["warnings"]
    assert (
        warning.startswith("2 of 2 postings")
        and "--further-date-formats" in warning
        and warning in caplog.text
    )
