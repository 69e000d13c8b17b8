"""DataFrame helpers for projection, casting, null handling, unions and row replication."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopline.functions.missing import UNKNOWN_TEXT


def select_and_rename(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Select, reorder and rename columns. ``column_map`` maps each new name to its source column."""
    return df.select(*column_map.values()).toDF(*column_map)


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    return df.to(schema)


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    return df.replace([math.nan, math.inf, -math.inf], None, float_cols)


def fill_with_zero(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Replace null, NaN and infinite values with their type's zero value: 0, ``'0'`` or false.

    If ``count_as`` is set, add a column of that name with the number of values replaced per row.
    """
    cleaned = non_finite_to_null(df)
    if count_as:
        null_flags = F.array(*map(F.isnull, df.columns))
        cleaned = cleaned.withColumn(
            count_as, F.size(F.filter(null_flags, lambda flag: flag))
        )
    return cleaned.fillna(0).fillna(UNKNOWN_TEXT).fillna(False)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union named tables, prepending a ``table_name`` column that identifies each row's source."""
    return union_by_name(
        *[
            table.select(F.lit(name).alias("table_name"), "*")
            for name, table in tables.items()
        ]
    )


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 10_000) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Large counts are split into chunks and rebalanced across the cluster before being exploded.
    """
    chunks = df.filter(F.col(count_col) > 0).withColumn(
        "_done", F.explode(F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(chunk)))
    )
    n_copies = F.least(F.col(count_col) - F.col("_done"), F.lit(chunk))
    return (
        chunks.hint("rebalance")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), n_copies)))
        .drop(count_col, "_done", "_copy")
    )
