"""Row selection: deduplication by key, and top-k overall or per group.

Each task reduces its own rows before the shuffle, so a hot key contributes at most a few rows per
task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row by ``order_by``. Nulls sort first.

    All values come from that one row. ``aggregates`` are computed over all of the key's rows and
    added as extra columns. Also supports streaming DataFrames in update mode.
    """
    value_cols = [name for name in df.columns if name not in keys]
    last_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(last_row, *agg_exprs)
        .select(*keys, "_last.*", *aggregates)
    )


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Limit to the first ``k`` rows by ``order_by``, then prepend their row number as ``place``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return each group's first ``k`` rows by ``order_by``, with their row number as ``place``.

    Spark applies the limit before the shuffle for any ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)
