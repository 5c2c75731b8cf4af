import os
import random
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from jobloom.plans.collection_jobs import save_raw_csv
from jobloom.sources import workspace
from jobloom.sources.batches import AppendTable
from jobloom.sources.csv_datasets import read_csv, write_csv
from jobloom.sources.files import Location, read_json, write_json
from jobloom.sources.partitions import PartitionedTable
from jobloom.sources.postings import publish_curated, read_curated, read_raw
from jobloom.sources.tables import (
    collect_at_most,
    read_table,
    create_local_df,
    write_table,
)
from tests.support import failing_on_call, values


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(4)
    tokens = [*"a ,\"\\\n\r\t\0#'é😀\N{ZERO WIDTH NO-BREAK SPACE}", "\r\n", "nan"]
    rows = [
        [*["".join(rng.choices(tokens, k=rng.randrange(1, 5))) for _ in range(3)], n]
        for n in range(2000)
    ]
    df = create_local_df(
        spark,
        [(a, n, [b, ""], c) for a, b, c, n in rows],
        "a string, n int, b array<string>, c string",
    )
    write_csv(df, str(tmp_path / "out"))
    assert values(read_csv(spark, str(tmp_path / "out"), dict(df.dtypes))) == values(df)


def test_save_raw_csv_is_idempotent(spark, tmp_path):
    raw_df = create_local_df(
        spark,
        [(1, "", datetime(2025, 3, 9, 2, 30, 5, 999))],
        "seq bigint, title string, at timestamp_ntz",
    )
    save_raw_csv(raw_df, str(tmp_path / "new" / "raw"))
    assert values(save_raw_csv(raw_df, str(tmp_path / "new" / "raw"))) == [
        (1, None, datetime(2025, 3, 9, 2, 30, 5))
    ]


@pytest.mark.parametrize("write", [write_table, write_csv])
def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_save_raw_csv_writes_no_files_for_empty_input(spark, empty_dir, tmp_path):
    assert save_raw_csv(
        read_table(spark, empty_dir, "raw_postings"), str(tmp_path / "raw")
    ).isEmpty()
    assert not os.listdir(tmp_path)


def test_save_raw_csv_clears_previous_output_for_empty_input(spark, tmp_path):
    save_raw_csv(spark.range(3), str(tmp_path / "raw"))
    save_raw_csv(spark.range(0), str(tmp_path / "raw"))
    assert read_csv(spark, str(tmp_path / "raw"), {}).collect() == []


def test_failed_json_write_preserves_previous_file(spark, tmp_path):
    path = str(tmp_path / "report.json")
    write_json(spark, path, {"rows": ["first"]})
    write_json(spark, path, {"rows": iter(["é", {}]), "none": []})
    with pytest.raises(ZeroDivisionError):
        write_json(
            spark, path, {"rows": (1 / divisor for divisor in range(9000, -1, -1))}
        )
    assert read_json(spark, path) == {"rows": ["é", {}], "none": []}
    assert not list(tmp_path.glob("*draft*"))


def test_drop_staged_deletes_files(spark):
    staged_df = workspace.stage(spark.range(3))
    files = [Location(spark, path) for path in staged_df.inputFiles()]
    workspace.drop_staged(staged_df)
    assert files and not any(file.exists() for file in files)


def test_read_raw_csv_casts_by_column_name_and_assigns_seq_in_file_order(
    spark, tmp_path
):
    header = "yoe_min,job_id,extra.note\r\n"
    (tmp_path / "b b.csv").write_bytes(f"{header}maybe,third,N/A\r\n".encode())
    (tmp_path / "a.csv").write_bytes(
        f'{header}3.0,first,"two\nlines"\r\n,second, x\r\n'.encode("utf-8-sig")
    )
    raw_df = read_raw(spark, str(tmp_path))
    assert raw_df.dtypes == [
        ("seq", "bigint"),
        ("yoe_min", "int"),
        ("job_id", "string"),
        ("extra.note", "string"),
    ]
    assert [row[1:] for row in values(raw_df)] == [
        (3, "first", "two\nlines"),
        (None, "second", " x"),
        (None, "third", None),
    ]


def test_read_raw_parquet_casts_to_schema_and_adds_seq(spark, tmp_path):
    source_df = create_local_df(
        spark, [("b", 90_000), ("a", 50)], "job_id string, salary_midpoint int"
    )
    source_df.coalesce(1).write.parquet(str(tmp_path / "raw"))
    assert values(read_raw(spark, str(tmp_path / "raw"))) == [
        (0, "b", "90000"),
        (1, "a", "50"),
    ]


def test_read_curated_handles_missing_skills_dataset(spark, small_dir, tmp_path):
    tables = [
        read_table(spark, small_dir, name)
        for name in ("archive_postings", "archive_skills")
    ]
    published = publish_curated(*tables, str(tmp_path))
    postings_df, skills_df = read_curated(
        spark, published.postings, str(tmp_path / "elsewhere")
    )
    assert skills_df is None
    assert postings_df.dtypes == [*tables[0].dtypes, ("skills_list", "array<string>")]
    assert postings_df.count() == tables[0].count()


def test_append_table_ignores_uncommitted_batches_and_keeps_committed_ones(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), {"id": "bigint"})
    table.write(spark.range(2), 0)
    spark.range(50, 60).write.parquet(str(tmp_path / "batch=1"))
    assert values(table.read()) == [(0,), (1,)]
    table.write(spark.range(5, 6), 1)
    table.write(spark.range(6, 7), 1)
    assert values(table.read()) == [(0,), (1,), (5,)]


def test_upsert_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    def to_df(*rows):
        return create_local_df(spark, rows, "key string, value int, part string")

    table = PartitionedTable(
        spark,
        str(tmp_path),
        {"key": "string", "value": "int", "part": "string"},
        "part",
    )
    table.upsert(
        to_df(("a", 1, "01"), ("b", 2, "01"), ("c", 3, "1"), (None, 4, None)),
        ["key"],
        0,
    )
    unaffected_files = table.read(["1"]).inputFiles()
    assert (
        table.beside(to_df(("c", 0, "1"), ("d", 0, "new"))).inputFiles()
        == unaffected_files
    )
    table.upsert(to_df(("a", 5, "01"), (None, 6, None)), ["key"], 1)
    assert values(table.read()) == [
        (None, 6, None),
        ("a", 5, "01"),
        ("b", 2, "01"),
        ("c", 3, "1"),
    ]
    assert (
        table.read(["1"]).inputFiles() == unaffected_files
        and spark.read.parquet(str(tmp_path)).count() == 4
    )


def test_interrupted_update_is_replayed_from_staged_copy(spark, tmp_path):
    def increment_total():
        return table.read().withColumn("total", col("total") + 1)

    table = PartitionedTable(
        spark, str(tmp_path), {"total": "int", "id": "bigint"}, "id"
    )
    table.overwrite(spark.range(2).withColumn("total", lit(10)))
    with failing_on_call(PartitionedTable, "overwrite", 1):
        table.update(increment_total, 7)
    # Simulate a partition corrupted by the interrupted write.
    table.overwrite(spark.range(1).withColumn("total", lit(-1)))
    table.update(increment_total, 7)
    assert values(table.read()) == [(11, 0), (11, 1)]


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.scratch_folder(
        spark, "test"
    )


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_staging_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_measure_counts_bytes_in_string_and_array_columns(spark):
    size = workspace.measure(
        create_local_df(
            spark,
            [("x" * 5000, ["y" * 3000]), (None, None)],
            "a string, b array<string>",
        )
    )
    assert size.count == 2 and 8000 < size.bytes < 8200


def test_collect_at_most_returns_none_above_row_limit(spark):
    assert collect_at_most(spark.range(2), 2) == [{"id": 0}, {"id": 1}]
    assert collect_at_most(spark.range(3), 2) is None
