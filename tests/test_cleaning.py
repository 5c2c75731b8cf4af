import json
from datetime import date

import pytest

from jobloom.cleaning import features, skill_lists
from jobloom.cleaning.audit import quality_counters
from jobloom.cleaning.duplicates import deduplicate
from jobloom.cleaning.key_tables import DedupKeyStore
from jobloom.cleaning.salaries import clean_salaries
from jobloom.cleaning.sql import CLEAN_POSTINGS, PARSE_SKILLS
from jobloom.cleaning.standardize import standardize
from jobloom.cleaning.steps import CleaningOptions, load_cleaning_options
from jobloom.plans import cleaning_job
from jobloom.plans.incremental_cleaning import IncrementalCleaning
from jobloom.rules import (
    DELIVERED_DATE_FORMATS,
    SKILL_RULES_WITH_CANONICAL_NAMES,
    SKILL_RULES,
    SNAPSHOT_TIME,
)
from jobloom.schemas import ARCHIVE_POSTINGS, CLEANED_POSTINGS, RAW_POSTINGS
from jobloom.sources.batches import AppendTable
from jobloom.sources.partitions import PartitionedTable
from jobloom.sources.tables import read_table, table_path
from tests.odd_tables import read_rows
from tests.support import (
    assert_matches_sql,
    failing_on_call,
    opened_folders,
    make_df,
    values,
)

OPTIONS = CleaningOptions(SNAPSHOT_TIME)
VALID_POSTING = {
    "title": "Engineer",
    "company": "Acme",
    "role_category": "Data",
    "date_posted": "2025-03-01",
    "skills": "py",
}


def make_raw_df(spark, rows):
    return make_df(
        spark, RAW_POSTINGS, [row | {"seq": seq} for seq, row in enumerate(rows)]
    )


def apply_cleaning_step(step, spark, input_col, inputs, *output_cols):
    """Apply a cleaning step to the input values and return the output column values in input order."""
    rows = values(
        step(make_raw_df(spark, [{input_col: value} for value in inputs])),
        "seq",
        *output_cols,
    )
    return [row[1] if len(output_cols) == 1 else row[1:] for row in rows]


def test_listing_dedup_ignores_rows_dropped_by_id_dedup(spark):
    rows = [
        ("a", "X"),
        ("a", "Y"),
        ("b", "Y"),
        ("c", "X"),
        (None, "Z"),
        (None, "W"),
        ("", "V"),
    ]
    deduped_df = deduplicate(
        make_raw_df(
            spark, [{"job_id": job_id, "title": title} for job_id, title in rows]
        ).repartition(3)
    )
    assert (
        values(deduped_df, "seq")
        == values(deduplicate(deduped_df), "seq")
        == [(0,), (2,), (4,), (6,)]
    )


def test_standardizes_remote_type_and_derives_date_parts(spark):
    remote_types = apply_cleaning_step(
        standardize,
        spark,
        "remote_type",
        ["WFH", " In Office", "Flexible", None],
        "remote_type",
    )
    assert remote_types == ["Remote", "On-site", "Flexible", None]
    date_parts = apply_cleaning_step(
        standardize, spark, "date_posted", ["2024-12-30", "soon"], "year_month", "week"
    )
    assert date_parts == [("2024-12", 1), (None, None)]


def test_parses_custom_date_format(spark):
    months = apply_cleaning_step(
        lambda raw_df: standardize(raw_df, "MM/dd/yyyy"),
        spark,
        "date_posted",
        ["02/03/2025", "x"],
        "year_month",
    )
    assert months == ["2025-02", None]


def test_salary_bounds_and_bands(spark):
    cases = {
        "14": (None, None),
        "15": (31_200, "<$80k"),
        "288": (599_040, "$280k+"),
        "289": (None, None),
        "300": (None, None),
        "-5": (None, None),
        "29999": (None, None),
        "30000": (30_000, "<$80k"),
        "80000": (80_000, "<$80k"),
        "80001": (80_001, "$80-110k"),
        "2.8e5": (280_000, "$210-280k"),
        "600000": (600_000, "$280k+"),
        "600001": (None, None),
        "competitive": (None, None),
    }
    actual = apply_cleaning_step(
        clean_salaries,
        spark,
        "salary_midpoint",
        cases,
        "salary_midpoint",
        "salary_band",
    )
    assert actual == list(cases.values())


def test_normalizes_skill_names_and_sets_flags(spark):
    cases = {
        "SQL,AWS": ("Aws|Sql", False, False),
        "postgres; MySQL, gcp": ("GCP|SQL", True, True),
        "A/B Testing,R,pl/sql": ("B Testing|Pl|Sql", False, False),
        "sklearn|scikit-learn": ("Scikit-Learn|scikit-learn", False, False),
        "Jira; R": ("", False, False),
        None: ("", False, False),
    }
    actual = apply_cleaning_step(
        skill_lists.clean_skills,
        spark,
        "skills",
        cases,
        "skills_clean",
        "requires_sql",
        "requires_cloud",
    )
    assert actual == list(cases.values())


def test_canonical_skill_names_can_map_to_themselves(spark):
    parsed_df = skill_lists.parse_skills(
        make_raw_df(spark, [{"skills": "SQL,aws"}]), SKILL_RULES_WITH_CANONICAL_NAMES
    )
    assert values(parsed_df, "skills_list") == [(["AWS", "SQL"],)]


def test_builtin_skill_rules_match_sample_table(small_dir):
    assert SKILL_RULES == {
        row["spelling"]: row["skill"] for row in read_rows(small_dir, "skill_rules")
    }


def test_skills_match_sql_when_rules_exceed_inline_limit(
    spark, odd_dir, any_limits, monkeypatch
):
    monkeypatch.setattr(skill_lists, "MAX_INLINE_RULES", 3)
    raw_skills_df = read_table(spark, odd_dir, "raw_postings").select("seq", "skills")
    parsed_df = skill_lists.clean_skills(
        raw_skills_df, read_table(spark, odd_dir, "skill_rules")
    )
    assert_matches_sql(parsed_df.drop("skills"), PARSE_SKILLS, odd_dir)


def test_engineer_features_handles_nulls(spark):
    rows = [
        {"role_category": "Data", "salary_midpoint": salary}
        for salary in (100_000.0, 200_000.0, None)
    ]
    features_df = features.engineer_features(
        make_df(spark, ARCHIVE_POSTINGS, rows)
    ).drop(*ARCHIVE_POSTINGS)
    assert values(features_df) == [
        (2, pct_diff, False, False, "Other") for pct_diff in (None, -33.3, 33.3)
    ]


def test_deduplicates_before_trimming_and_validation(spark):
    rows = [
        VALID_POSTING | {"job_id": "a"},
        VALID_POSTING | {"job_id": "a ", "title": "Engineer "},
        VALID_POSTING | {"job_id": "b", "title": "Analyst", "skills": "Jira"},
        VALID_POSTING | {"job_id": "b", "title": "Analyst"},
    ]
    assert values(
        cleaning_job.Cleaning(make_raw_df(spark, rows), OPTIONS).postings,
        "seq",
        "job_id",
    ) == [(0, "a"), (1, "a")]


def test_job_writes_both_tables_and_report_with_consistent_row_counts(
    spark, small_dir, tmp_path
):
    input_path = table_path(small_dir, "raw_postings")
    outputs = cleaning_job.run_cleaning(spark, input_path, str(tmp_path), OPTIONS)
    postings_df = spark.read.parquet(str(tmp_path / cleaning_job.POSTINGS_TABLE))
    skills_df = spark.read.parquet(str(tmp_path / cleaning_job.SKILLS_TABLE))
    assert (
        outputs.postings.dtypes == list(CLEANED_POSTINGS.items())
        and dict(postings_df.dtypes) == CLEANED_POSTINGS
    )
    assert all(
        "/year_month=20" in file
        for df in (postings_df, skills_df)
        for file in df.inputFiles()
    )
    assert skills_df.count() == sum(
        count for count, in values(postings_df, "num_skills")
    )

    report = json.loads((tmp_path / cleaning_job.REPORT_FILE).read_text())
    first_step, second_step = report["steps"]
    assert (
        report["input_file"] == input_path
        and first_step["detail"]
        and first_step["rows_after"] == second_step["rows_before"]
    )
    assert report["raw_shape"] == {"rows": first_step["rows_before"], "cols": 27}
    assert report["final_shape"] == {"rows": postings_df.count(), "cols": 38}
    assert (
        report["quality_counters"]
        == quality_counters(read_table(spark, small_dir, "raw_postings"))
        .first()
        .asDict()
    )
    report_row = cleaning_job.read_report(
        spark, str(tmp_path / cleaning_job.REPORT_FILE)
    ).first()
    assert report_row.asDict(recursive=True) == report | {"run_at": SNAPSHOT_TIME}


def test_csv_with_partial_schema_skips_rules_and_keeps_unknown_columns(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(
        "job_id,title,company,role_category,team.size\na,T,C,R,5\na,U,C,R,6\nb,V,NA,R,7\n"
    )
    outputs = cleaning_job.run_cleaning(
        spark, str(tmp_path / "raw.csv"), str(tmp_path / "out"), OPTIONS
    )
    assert outputs.postings.columns == [
        "seq",
        "job_id",
        "title",
        "company",
        "role_category",
        "team.size",
    ]
    assert values(outputs.postings) == [(0, "a", "T", "C", "R", "5")]
    assert outputs.skills.isEmpty()


def test_unknown_columns_pass_through_when_names_collide_with_temp_columns(spark):
    names = [
        "is_valid",
        "Reasons",
        "was_hourly",
        "was_outlier",
        "role_median",
        "_position",
        "_computed",
        "given_x",
    ]
    raw_df = make_raw_df(spark, [VALID_POSTING | {"salary_midpoint": "50"}]).selectExpr(
        "*", *[f"'{n}' AS {n}" for n in names]
    )
    assert values(
        cleaning_job.Cleaning(raw_df, OPTIONS).postings, "salary_midpoint", *names
    ) == [(104_000.0, *names)]


def test_empty_result_writes_readable_tables(spark, tmp_path):
    cleaning_job.Cleaning(make_raw_df(spark, [VALID_POSTING]), OPTIONS).write(
        str(tmp_path), "first"
    )
    cleaning_job.Cleaning(
        make_raw_df(spark, [VALID_POSTING | {"title": None}]), OPTIONS
    ).write(str(tmp_path), "second")
    assert (
        spark.read.parquet(str(tmp_path / cleaning_job.POSTINGS_TABLE)).collect() == []
    )


def test_trims_ascii_separator_characters(spark):
    assert values(
        standardize(make_raw_df(spark, [{"title": "\x1c \x1fa\x1db\x1e"}])), "title"
    ) == [("a\x1db",)]


def test_fallback_date_formats_require_exact_match(spark):
    valid_dates = [
        "2025-03-09",
        " 03/09/2025",
        "2025-03-09T23:59:59",
        "2025-03-09 02:30:00",
    ]
    invalid_dates = [
        "3/9/2025",
        "02/30/2025",
        "2025-03-09 24:00:00",
        "2025-03-09T10:00",
        "03/09/0000",
        "03/09/2025 x",
    ]
    invalid_dates.append("2025-03-09t10:00:00")
    raw_df = make_raw_df(
        spark, [{"date_posted": text} for text in valid_dates + invalid_dates]
    )
    parsed = values(
        standardize(raw_df, further_formats=DELIVERED_DATE_FORMATS),
        "seq",
        "date_posted",
    )
    assert [day for _, day in parsed] == [date(2025, 3, 9)] * len(valid_dates) + [
        None
    ] * len(invalid_dates)


def test_parse_skills_supports_streaming_with_large_rule_table(spark, tmp_path):
    rules_df = spark.range(3000).selectExpr(
        "concat('tool ', id) AS spelling", "concat('T', id) AS skill"
    )
    make_raw_df(spark, [{"skills": "tool 7; Tool 2999; other"}]).write.parquet(
        str(tmp_path / "in")
    )
    parsed_df = skill_lists.parse_skills(
        spark.readStream.schema("skills string").parquet(str(tmp_path / "in")), rules_df
    )
    writer = parsed_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.start(str(tmp_path / "out")).awaitTermination()
    assert values(spark.read.parquet(str(tmp_path / "out")), "skills_list") == [
        (["Other", "T2999", "T7"],)
    ]


def test_error_lists_missing_required_columns(spark):
    with pytest.raises(ValueError, match="company, role_category"):
        cleaning_job.Cleaning(
            make_raw_df(spark, []).drop("company", "role_category"), OPTIONS
        )


def test_quarantine_preserves_raw_values_of_rejected_rows(spark, tmp_path):
    rows = [
        VALID_POSTING,
        VALID_POSTING | {"title": " nan", "date_posted": "2024-09-23", "skills": "R"},
    ]
    cleaning_job.quarantine_invalid(
        make_raw_df(spark, rows), str(tmp_path / "quarantine"), OPTIONS
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantine_df.columns == [*RAW_POSTINGS, "reasons"]
    assert values(quarantine_df, "title", "reasons") == [
        (" nan", ["missing_title", "too_old", "no_skills"])
    ]


def test_incremental_cleaning_recovers_from_failure_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    def open_table():
        return IncrementalCleaning(
            spark, str(tmp_path), load_cleaning_options(spark, odd_dir)
        )

    raw_df = read_table(spark, odd_dir, "raw_postings")
    first_batch_df = raw_df.filter("seq < 1e18")
    second_batch_df = raw_df.filter("seq >= 1e18")
    assert open_table().add(1, first_batch_df)
    rows_before_failure = values(open_table().read())
    with failing_on_call(AppendTable, "rewrite", 1):
        open_table().add(2, second_batch_df)
    assert (
        open_table().finished() == [1]
        and values(open_table().read()) == rows_before_failure
    )
    with pytest.raises(ValueError, match="interrupted"):
        open_table().add(3, second_batch_df)

    assert [
        open_table().add(1, None),
        open_table().add(2, second_batch_df),
        open_table().add(2, second_batch_df),
    ] == [False, True, False]
    with pytest.raises(ValueError, match="too late"):
        open_table().add(0, first_batch_df)
    assert_matches_sql(open_table().read(), CLEAN_POSTINGS, odd_dir)


def test_small_batch_scans_one_partition_per_key_store_and_retry_discards_uncommitted_keys(
    spark, tmp_path
):
    def make_postings_df(*ids):
        return make_df(
            spark,
            RAW_POSTINGS,
            [
                VALID_POSTING | {"seq": n, "job_id": f"j{n}", "title": f"T{n}"}
                for n in ids
            ],
        )

    table = IncrementalCleaning(spark, str(tmp_path), OPTIONS)
    table.add(0, make_postings_df(*range(100)))
    with opened_folders(PartitionedTable, "read") as scans, failing_on_call(
        DedupKeyStore, "admit", 2
    ):
        table.add(1, make_postings_df(200))
    assert (
        list(map(len, scans)) == [1, 1]
        and len(list(tmp_path.glob("seen_*/prefix=*"))) == 32
    )
    table.add(1, make_postings_df())
    table.add(2, make_postings_df(200))
    assert table.read().count() == 101


def test_key_store_adds_partitions_as_it_grows_without_losing_keys(spark, tmp_path):
    def insert_and_count_new_keys(batch_id, start, end):
        return key_store.admit(
            spark.range(start, end).selectExpr("id AS seq", "id AS job_id"), batch_id
        ).count()

    key_store = DedupKeyStore(spark, str(tmp_path), ["job_id"], partition_bytes=1000)
    assert [
        insert_and_count_new_keys(0, 0, 400),
        insert_and_count_new_keys(1, 300, 440),
    ] == [400, 40]
    assert {len(path.name) for path in tmp_path.glob("prefix=*")} == {
        len("prefix=a"),
        len("prefix=ab"),
    }
    with opened_folders(PartitionedTable, "read") as scans:
        assert [
            insert_and_count_new_keys(2, 439, 440),
            insert_and_count_new_keys(3, 0, 441),
        ] == [0, 1]
    assert len(scans[0]) == 2
