"""Executor-side JSON serialization of the insight report's result tables.

Each row is serialized to one fragment, and a table is its ordered fragments joined with commas. The same applies to
nested layouts, where the first and last row of a group include its brackets. Large tables are written as ordered part
files whose bytes are copied into the report, so there is no size limit; only small tables are collected to the driver
along with their aggregates.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from jobloom.operators.joins import join_lookup
from jobloom.session import get_max_group_rows
from jobloom.sources.files import (
    JsonFragments,
    Location,
    FileBackedText,
    TemporaryFolder,
)
from jobloom.sources.workspace import checkpoint, get_staging_folder

_SMALL_TABLE_MAX_ROWS = 10_000


@dataclass(frozen=True)
class JsonLayout:
    """A nested JSON layout that renders each row as ``item`` and wraps each ``group`` in ``opening``/``closing``."""

    brackets: str
    group: str
    opening: Callable[[], Column]
    item: Callable[[], Column]
    closing: str

    def piece(self, is_first: Column, is_last: Column) -> Column:
        return concat_ws(
            "", when(is_first, self.opening()), self.item(), when(is_last, self.closing)
        )


def grouped_rows_layout(group_col: str) -> JsonLayout:
    """Return the layout for a JSON object that maps each group key to an array of its rows."""
    return JsonLayout(
        "{}",
        group_col,
        lambda: concat(_to_json_value(col(group_col)), lit(": [")),
        partial(col, "_json"),
        "]",
    )


def pivoted_layout(group_col: str, key_col: str, value_col: str) -> JsonLayout:
    """Return the layout for a JSON array with one object per group, holding its label and each row's key-value pair.

    To avoid collisions, a key matching ``group_col`` (ignoring trailing underscores) gets an extra underscore.
    """

    def format_entry() -> Column:
        escaped_key = concat_ws(
            "", key_col, when(col(key_col).rlike(rf"\A{group_col}_*\z"), "_")
        )
        return concat(
            _to_json_value(escaped_key), lit(": "), _to_json_value(col(value_col))
        )

    return JsonLayout(
        "[]",
        group_col,
        lambda: format_string(f'{{"{group_col}": %s, ', _to_json_value(col(group_col))),
        format_entry,
        "}",
    )


class ResultTable:
    """A query result table with its row ``count`` and the aggregate values computed over it (``figures``)."""

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        aggregates: Mapping[str, Column],
        nesting: JsonLayout | None = None,
    ):
        self._rows = rows.withColumn(
            "_json", to_json(struct("*"), {"ignoreNullFields": "false"})
        )
        self._order, self._nesting = order_by, nesting
        # Most tables are small and are collected with their aggregates. Larger ones are checkpointed and re-aggregated.
        max_rows = min(_SMALL_TABLE_MAX_ROWS, get_max_group_rows(rows.sparkSession))
        head_df, json_cols, agg_exprs = (
            self._rows.limit(max_rows + 1),
            ["_json"],
            [count("*"), *aggregates.values()],
        )
        if nesting:
            bounds = (
                bound.over(Window.partitionBy(nesting.group))
                for bound in self._group_ends()
            )
            head_df, json_cols = self._nested(head_df, *bounds), ["_json", "_nested"]
        fragments = when(
            count("*") <= max_rows,
            struct([self._in_order(name).alias(name) for name in json_cols]),
        )
        self._texts, self.count, *agg_values = head_df.agg(
            fragments, *agg_exprs
        ).first()
        if self._texts is None:
            self._rows = checkpoint(self._rows)
            self.count, *agg_values = self._rows.agg(*agg_exprs).first()
        self.figures = dict(zip(aggregates, agg_values))

    def listed(self) -> JsonFragments:
        """Return the rows as a JSON array of objects, for ``write_json``."""
        return JsonFragments("[]", partial(self._parts, "_json"))

    def nested(self) -> JsonFragments:
        """Return the rows in their nested layout, for ``write_json``."""
        return JsonFragments(self._nesting.brackets, partial(self._parts, "_nested"))

    def as_json(self) -> Column:
        """Return all rows as a single JSON array string."""
        if self._texts is not None:
            return lit(f"[{','.join(self._texts['_json'])}]")
        json_array = concat(
            lit("["), array_join(self._in_order("_json"), ","), lit("]")
        )
        return self._rows.select(json_array).scalar()

    def _parts(self, json_col: str, separator: str) -> Iterator[str | FileBackedText]:
        if self._texts is not None:
            yield separator.join(self._texts[json_col])
            return
        rows = self._rows
        if json_col == "_nested":
            group_col = self._nesting.group
            bounds_df = (
                rows.groupBy(group_col)
                .agg(*self._group_ends())
                .toDF(group_col, "_first", "_last")
            )
            rows = self._nested(
                join_lookup(rows, bounds_df, [group_col]), col("_first"), col("_last")
            )
        num_partitions = self.count // get_max_group_rows(rows.sparkSession) + 1
        sorted_df = rows.repartitionByRange(
            num_partitions, *self._order
        ).sortWithinPartitions(*self._order)
        yield from _write_text_parts(sorted_df.select(json_col), separator)

    def _group_ends(self) -> tuple[Column, Column]:
        return F.min(struct(*self._order)), F.max(struct(*self._order))

    def _nested(
        self, rows: DataFrame, first_key: Column, last_key: Column
    ) -> DataFrame:
        sort_key = struct(*self._order)
        return rows.withColumn(
            "_nested", self._nesting.piece(sort_key == first_key, sort_key == last_key)
        )

    def _in_order(self, json_col: str) -> Column:
        return sort_array(collect_list(struct(*self._order, json_col)))[json_col]


def _to_json_value(value: Column) -> Column:
    json_array = to_json(array(value))
    return json_array.substr(lit(2), length(json_array) - 2)


def _write_text_parts(pieces: DataFrame, separator: str) -> Iterator[FileBackedText]:
    """Write a non-empty string column as delimited part files and yield them in order. They are deleted afterwards."""
    spark = pieces.sparkSession
    temp_folder = TemporaryFolder(spark, get_staging_folder(spark), "answer")
    try:
        path = f"{temp_folder.path}/rows"
        pieces.write.option("maxRecordsPerFile", 0).text(
            path, compression="none", lineSep=separator
        )
        part_names = [
            name for name in Location(spark, path).names() if name.startswith("part-")
        ]
        part_paths = [
            f"{path}/{name}"
            for name in sorted(part_names, key=lambda name: int(name.split("-")[1]))
        ]
        *parts, last_part = [
            FileBackedText(file, size)
            for file in part_paths
            if (size := Location(spark, file).size())
        ]
        yield from parts
        yield FileBackedText(last_part.path, last_part.size - len(separator))
    finally:
        temp_folder.remove()
