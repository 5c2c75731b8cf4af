"""Helpers for naming intermediate columns and avoiding their repeated evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, struct


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each exactly once per row.

    After a plain ``withColumns``, Spark inlines an expression into every later filter that references its column.
    Exploding a one-element array materializes the value without adding rows or shuffles.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    computed_df = rows.withColumn("_computed", explode(array(values)))
    return computed_df.withColumns(
        {name: col(f"_computed.{name}") for name in columns}
    ).drop("_computed")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name
