"""Helpers for building small tables and comparing results."""

import itertools
import math
import os
from contextlib import contextmanager

import duckdb
import pytest

from jobloom.schemas import TABLES, to_ddl
from jobloom.session import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from jobloom.sources.tables import create_local_df, table_path


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def low_size_thresholds(spark, group_rows=20):
    """Temporarily disable broadcast joins and lower the skew threshold so a few dozen rows make a hot key."""
    return settings(
        spark,
        {
            BROADCAST_BYTES_KEY: "0",
            GROUP_ROWS_KEY: str(group_rows),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


@contextmanager
def failing_on_call(owner, method, number):
    """Inject a failure right after call ``number`` (1-based) to ``method`` completes, and assert the block raises it."""
    original_method = getattr(owner, method)
    call_counter = itertools.count(1)

    def failing_wrapper(*args, **kwargs):
        result = original_method(*args, **kwargs)
        if next(call_counter) == number:
            raise RuntimeError("stopped on purpose")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, method, failing_wrapper)
        yield


@contextmanager
def opened_folders(owner, method):
    """Spy on a method that returns a DataFrame and yield a list of the directories scanned, one set per call."""
    original_method = getattr(owner, method)
    scanned_dirs = []

    def spy(*args, **kwargs):
        df = original_method(*args, **kwargs)
        scanned_dirs.append({os.path.dirname(path) for path in df.inputFiles()})
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, spy)
        yield scanned_dirs


def make_df(spark, columns, rows):
    """Create a DataFrame with the given schema from dicts, filling missing fields with null."""
    return create_local_df(
        spark, [[row.get(name) for name in columns] for row in rows], to_ddl(columns)
    )


def records(frame):
    return frame.toArrow().to_pylist()


def values(frame, *columns):
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = frame.select(*columns) if columns else frame
    return sorted(
        (tuple(record.values()) for record in records(selected_df)), key=_sort_key
    )


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in TABLES:
        path = table_path(data_dir, name)
        file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(frame, statement, data_dir):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        assert frame.columns == expected.columns
        assert_same_rows(values(frame), expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, int | float):
        return (
            math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row):
    """Sort by non-float values first so that floating-point error cannot change the row order."""
    exact_keys = [
        (1, value) if not isinstance(value, float | None) else (0,) for value in row
    ]
    float_keys = [
        (1, round(value, 6)) if isinstance(value, float) and value == value else (0,)
        for value in row
    ]
    return exact_keys, float_keys
