"""Tests for the CSV reader. All input files are synthetic, and many are intentionally malformed."""

import csv
import gzip
import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from jobloom.collection.drops import (
    read_folder_records,
    read_landing_folder,
    split_records,
    select_valid_records,
)
from jobloom.sources import csv_records
from jobloom.sources.csv_records import MalformedCsvError, read_raw_records, scan_csv
from jobloom.sources.postings import read_curated, read_raw
from jobloom.sources.workspace import stage
from tests.support import settings, values

HEADER = ["job_id", "title", "company"]


def small_block_limits(spark, split_bytes=1000, lines=7):
    """Temporarily lower the split and Arrow batch sizes so even a small file yields many splits and small blocks."""
    conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": lines,
    }
    return settings(spark, conf)


def generate_edge_case_csv(seed, num_records):
    """Return CSV text with mixed quoting, line endings and blank lines, along with the expected parsed records."""
    rng = random.Random(seed)
    text = "\N{ZERO WIDTH NO-BREAK SPACE}\r\n" + ",".join(HEADER)
    expected = []
    for i in range(num_records):
        record, fields = [f"{seed}-{i}"], [f"{seed}-{i}"]
        for _ in range(rng.choice([1, 2, 2, 2])):
            quoted = rng.random() < 0.4
            value = "".join(
                rng.choices(
                    ["a", "é", '"', "\r", *[",", "\n", "\n", "\r\n"] * quoted],
                    k=rng.randrange(9),
                )
            )
            record.append(value if quoted else f"x{value}x")
            fields.append(
                '"' + value.replace('"', '""') + '"' if quoted else record[-1]
            )
        text += rng.choice(["\n", "\r\n", "\n\r\n"]) + ",".join(fields)
        expected.append(record)
    return text, expected


@pytest.mark.parametrize("lines", [1, 7])
def test_records_are_independent_of_split_boundaries(
    spark, tmp_path, any_limits, lines
):
    expected = []
    for seed, num_records in enumerate([400, 0, 30]):
        text, rows = generate_edge_case_csv(seed, num_records)
        (tmp_path / f"{seed}.csv").write_bytes(text.encode())
        expected += rows
    (tmp_path / "blank.csv").write_bytes(b"\n\r\n")
    with small_block_limits(spark, lines=lines):
        scan = scan_csv(spark, str(tmp_path))
    assert (scan.header, scan.scanned) == (HEADER, len(expected))
    assert [row[2] for row in values(scan.records)] == expected


def test_preserves_record_order_when_task_reads_multiple_splits(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    assert read_raw(spark, str(tmp_path)).collect() == []
    (tmp_path / "raw.csv").write_text("\n".join(map(str, range(3000))))
    with small_block_limits(spark, 100, 10_000), settings(
        spark, {"spark.sql.files.maxPartitionNum": 2}
    ):
        assert [int(row[1]) for row in values(read_raw(spark, str(tmp_path)))] == list(
            range(1, 3000)
        )


def test_read_raw_matches_landing_folder_parser(spark, tmp_path):
    (tmp_path / "raw.csv").write_bytes(
        (generate_edge_case_csv(5, 200)[0] + '\n"a"b"c,5" disk,""\n ').encode()
    )
    landing_df = select_valid_records(
        split_records(read_landing_folder(spark, str(tmp_path)))
    )
    expected = [row[1:] for row in values(landing_df, "record_no", *HEADER)]
    assert [
        row[1:] for row in values(read_raw(spark, str(tmp_path)))
    ] == expected and len(expected) == 202


@pytest.mark.parametrize("lines", [1, 7])
def test_split_read_matches_whole_file_read(spark, tmp_path, any_limits, lines):
    file_contents = [
        generate_edge_case_csv(6, 300)[0]
        + '\na,b,c,surplus\nx,"stray,c\ny,"fine",c\n'
        + generate_edge_case_csv(7, 100)[0],
        'yoe_min,"un\nknown",job_id\r\n3,?,a\r\n\r\n4\r\n5,"cut off'
        + "\n\nand,on" * 300,
        "job_id,title\n",
        "\n\r\n",
        "",
        "title\nlast\n",
    ]
    for i, text in enumerate(file_contents):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    with small_block_limits(spark, lines=lines):
        records_df = read_folder_records(spark, str(tmp_path))
    assert values(records_df.drop("seq")) == values(
        split_records(read_landing_folder(spark, str(tmp_path)))
    )
    rows_by_seq = [
        row[1:] for row in values(records_df, "seq", "file_id", "record_no", "problem")
    ]
    assert rows_by_seq == sorted(rows_by_seq) and rows_by_seq[-1] == (5, 1, None)
    assert {problem for _, _, problem in rows_by_seq} == {
        None,
        "surplus_fields",
        "unclosed_quote",
    }


def test_large_landing_file_is_parsed_in_parallel(spark, tmp_path):
    (tmp_path / "raw.csv").write_text("job_id,title\n" + 'a,"two\nlines"\n' * 900)
    with small_block_limits(spark, lines=10_000):
        records_df = read_folder_records(spark, str(tmp_path))
    partition_sizes = [
        count for _, count in values(records_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 900 and max(partition_sizes) < 300


@pytest.mark.parametrize("first, later", [("\r\n", "\n"), ("\n", "\r\n")])
def test_read_curated_handles_mixed_line_endings(spark, tmp_path, first, later):
    lines = [f"{i},7{first if i < 100 else later}" for i in range(1000)]
    (tmp_path / "postings.csv").write_bytes(
        f"job_id,yoe_min{first}{''.join(lines)}".encode()
    )
    postings_df, _ = read_curated(spark, str(tmp_path / "postings.csv"))
    assert values(postings_df) == sorted((str(i), 7) for i in range(1000))


@pytest.mark.parametrize("title", ["plain", 'a "quoted", title', "two\nlines"])
def test_large_file_is_read_in_parallel_regardless_of_field_content(
    spark, tmp_path, title
):
    rows = [(f"job-{i}", title) for i in range(500)]
    with open(tmp_path / "raw.csv", "w", newline="") as file:
        csv.writer(file).writerows([("job_id", "title"), *rows])
    with small_block_limits(spark, lines=10_000):
        raw_df = read_raw(spark, str(tmp_path / "raw.csv"))
    assert [row[1:] for row in values(raw_df)] == rows
    assert (
        max(count for _, count in values(raw_df.groupBy(spark_partition_id()).count()))
        < len(rows) / 3
    )


def test_field_can_span_splits_up_to_max_record_bytes(spark, tmp_path):
    multiline_value = "looks,like,records\n\n" * 300
    (tmp_path / "raw.csv").write_text(f'a,b\n1,"{multiline_value}"\n2,short\n')
    with small_block_limits(spark):
        assert [row[2] for row in values(scan_csv(spark, str(tmp_path)).records)] == [
            ["1", multiline_value],
            ["2", "short"],
        ]
        with pytest.raises(MalformedCsvError, match="over 5000 bytes"):
            scan_csv(spark, str(tmp_path), max_record_bytes=5000)
        with pytest.raises(MalformedCsvError, match="over 5000 bytes"):
            read_raw_records(spark, str(tmp_path), max_record_bytes=5000)


@pytest.mark.parametrize(
    "changes, problem",
    [
        ({10: 'x,"stray,c'}, "never closed"),
        ({10: 'x,b,"stray'}, "never closed"),
        ({10: 'x,"stray,c', 500: 'y,"fine",c'}, "stray quote"),
        ({10: "x,b,c,surplus"}, "more fields"),
        ({10: 'x,b,"two', 11: 'lines",surplus'}, "more fields"),
    ],
)
def test_malformed_raw_csv_raises_with_file_name(spark, tmp_path, changes, problem):
    lines = [changes.get(i, f"{i},b,c") for i in range(1000)]
    (tmp_path / "good.csv").write_text('job_id,title,company\nz,"b",c\n')
    (tmp_path / "worse.csv").write_text("\n".join(["job_id,title,company", *lines]))
    with small_block_limits(spark, 4000, 12), pytest.raises(
        MalformedCsvError, match=f"worse.csv has .*{problem}"
    ):
        read_raw(spark, str(tmp_path))


@pytest.mark.parametrize(
    "text, problem",
    [
        ('job_id,skill\na,"stray\nb,"Go"\n', "stray quote"),
        ("job_id,skill\ra,Go\rb,Go\r", "carriage return"),
        ("skill,job_id\nGo,a\n", "another header"),
    ],
)
def test_malformed_curated_csv_raises_with_file_name(spark, tmp_path, text, problem):
    (tmp_path / "part-0.csv").write_text("job_id,skill\nz,Go\n")
    (tmp_path / "part-1.csv").write_bytes(text.encode())
    with pytest.raises(MalformedCsvError, match=f"part-1.csv has .*{problem}"):
        read_curated(spark, str(tmp_path))


def test_raises_when_scanned_and_parsed_counts_differ(spark, tmp_path, monkeypatch):
    (tmp_path / "raw.csv").write_text("a\n1\n2\n3\n")
    original_records = csv_records._records
    monkeypatch.setattr(
        csv_records,
        "_records",
        lambda *args: original_records(*args).filter("values[0] != '2'"),
    )
    with pytest.raises(
        MalformedCsvError, match="raw.csv has 4 records, of which 3 were parsed"
    ):
        scan_csv(spark, str(tmp_path))


@pytest.mark.parametrize("lines", [1, 3, 100])
def test_header_can_follow_empty_blocks_span_lines_and_repeat_as_data(
    spark, tmp_path, any_limits, lines
):
    header = '"job\nid",title\n'
    (tmp_path / "0.csv").write_text("\n" * 5 + header + ",\n\na,\na,\n" + header)
    (tmp_path / "1.csv").write_text(header)
    with small_block_limits(spark, lines=lines):
        scan = scan_csv(spark, str(tmp_path))
    assert (scan.header, scan.scanned) == (["job\nid", "title"], 4)
    assert [row[2] for row in values(scan.records)] == [
        ["", ""],
        ["a", ""],
        ["a", ""],
        scan.header,
    ]


def test_single_line_record_validation_uses_predicate_pushdown_and_column_pruning(
    spark, tmp_path, monkeypatch, capsys
):
    (tmp_path / "raw.csv").write_text("a,b\n" + '1,2\n3,"4,5"\n' * 20)
    captured_dfs = []
    original_numbered = csv_records.numbered
    monkeypatch.setattr(
        csv_records, "stage", lambda df: captured_dfs.append(df) or stage(df)
    )
    monkeypatch.setattr(
        csv_records,
        "numbered",
        lambda df, *args: captured_dfs.append(df) or original_numbered(df, *args),
    )
    with small_block_limits(spark):
        assert scan_csv(spark, str(tmp_path)).records.count() == 40
    _, fragments_df, _, validation_df = captured_dfs
    fragments_df.explain("formatted")
    assert re.search(
        r"PushedFilters: .*Not\(EqualTo\(plain,true\)\)", capsys.readouterr().out
    )
    validation_df.explain("formatted")
    (read_schema,) = re.findall("ReadSchema: .*if_outside.*", capsys.readouterr().out)
    assert "values" not in read_schema


def test_reads_gzip_file_with_duplicate_column_names_and_invalid_utf8(spark, tmp_path):
    (tmp_path / "raw.csv.gz").write_bytes(gzip.compress(b"a,A,\n1,\xff,3"))
    raw_df = read_raw(spark, str(tmp_path))
    assert raw_df.columns == ["seq", "a", "A1", "_c2"] and values(raw_df) == [
        (0, "1", "\N{REPLACEMENT CHARACTER}", "3")
    ]
