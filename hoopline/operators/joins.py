"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``left``, whose keys may be skewed, to ``right``, which has few rows per key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle
    and no downstream step relies on the join's partitioning. An input just grouped by the key
    breaks the first condition, and a subsequent group-by breaks the second. Adding a key hash to
    the join keys satisfies both, and lets the sort compare numbers instead of long, similar strings.

    The result has the columns of ``left`` followed by the non-key columns of ``right``. With
    ``null_safe``, null keys match each other.
    """
    right_aliases = {key: f"_their_{key}" for key in ("_key_hash", *on)}
    dtypes = dict(left.dtypes)
    typed_keys = ", ".join(f"CAST(`{key}` AS {dtypes[key]})" for key in on)
    key_hash = F.expr(f"xxhash64({typed_keys})")
    eq_op = "<=>" if null_safe else "="
    condition = F.expr(
        " AND ".join(
            f"`{key}` {eq_op} `{alias}`" for key, alias in right_aliases.items()
        )
    )
    return (
        left.withColumn("_key_hash", key_hash)
        .join(
            right.withColumn("_key_hash", key_hash).withColumnsRenamed(right_aliases),
            condition,
            how,
        )
        .drop("_key_hash", *right_aliases.values())
    )


def flag_membership(
    df: DataFrame, members: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``: 1 if the row's key is in ``members``, else 0. Never duplicates rows."""
    member_keys = members.select(*on).distinct().withColumn(flag_col, F.lit(1))
    return skew_safe_join(df, member_keys, on).fillna({flag_col: 0})


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is at most ``max_bytes``.

    Spark cannot estimate the size of an aggregate, so it would shuffle the large side of a join
    before detecting that this side is small. Larger tables fall back to a regular shuffle join.
    """
    materialized = materialize(df)
    size_bytes = (
        materialized.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    return F.broadcast(materialized) if size_bytes <= max_bytes else materialized
