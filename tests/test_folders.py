"""Tests for input directory layouts that Spark's readers would only partially load. All files are synthetic."""

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from jobloom.collection.drops import read_landing_folder
from jobloom.sources.csv_records import MalformedCsvError
from jobloom.sources.postings import read_curated, read_raw, scan_raw
from tests.support import values

NESTED_FOLDERS = ["2025/02/board", "2025/03/board", "latest"]


def write_file(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    write = pq.write_table if path.suffix == ".parquet" else pyarrow.csv.write_csv
    write(pa.table({name: [value] for name, value in columns.items()}), path)


@pytest.mark.parametrize("suffix", ["csv", "parquet"])
@pytest.mark.parametrize("names", [NESTED_FOLDERS, NESTED_FOLDERS[:2]])
def test_subfolders_are_read_in_path_order(spark, tmp_path, names, suffix):
    for name in (*names, "_temporary/unfinished"):
        write_file(tmp_path / f"{name}.{suffix}", job_id=name)
    raw = scan_raw(spark, str(tmp_path))
    assert [job_id for _, job_id in values(raw.rows)] == names and raw.scanned in (
        None,
        len(names),
    )


def test_landing_folder_is_read_recursively(spark, tmp_path):
    for name in NESTED_FOLDERS:
        write_file(tmp_path / f"{name}.csv", job_id=name)
    loaded_files = values(
        read_landing_folder(spark, str(tmp_path)), "file_id", "file_name"
    )
    assert loaded_files == [(1, "board.csv"), (2, "board.csv"), (3, "latest.csv")]


def test_parquet_schemas_are_merged(spark, tmp_path):
    write_file(tmp_path / "0.parquet", job_id="a", title="Analyst")
    write_file(tmp_path / "1.parquet", job_id="b", skills="go")
    raw = read_raw(spark, str(tmp_path))
    assert values(raw, "job_id", "title", "skills") == [
        ("a", "Analyst", None),
        ("b", None, "go"),
    ]


def test_discovers_partition_column_and_rejects_file_outside_partitions(
    spark, tmp_path
):
    write_file(tmp_path / "source=board/0.parquet", job_id="a")
    assert values(read_raw(spark, str(tmp_path)), "job_id", "source") == [
        ("a", "board")
    ]
    write_file(tmp_path / "beside.parquet", job_id="b")
    with pytest.raises(ValueError, match="beside.parquet lies outside"):
        read_raw(spark, str(tmp_path))


@pytest.mark.parametrize("encoding", ["utf-16", "utf-16-be", "utf-32"])
def test_rejects_utf16_and_utf32_csv(spark, tmp_path, encoding):
    (tmp_path / "raw.csv").write_text('job_id,title\na,"Analyst"\n', encoding)
    with pytest.raises(MalformedCsvError, match="raw.csv has UTF-16 or UTF-32"):
        read_raw(spark, str(tmp_path))


def test_read_curated_fails_before_first_release_is_published(spark, tmp_path):
    write_file(tmp_path / "release-1/postings.csv/part-0.csv", job_id="a")
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        read_curated(spark, str(tmp_path))
