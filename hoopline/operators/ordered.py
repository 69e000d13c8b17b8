"""Skew-safe window functions for groups of any size, up to the whole table.

A standard window sends each group to one task. These operators instead range-partition rows by
group and sort order into *slices* of roughly equal size, spreading a skewed group over many tasks.
The window runs within each slice, and a correction accounts for the group's other slices.

A slice boundary splits at most one group. There are therefore at most two correction rows per
shuffle partition, regardless of the data, so they can be broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hoopline.operators.joins import skew_safe_join
from hoopline.sources.scratch import materialize

_SLICE_COL = "_slice"


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition into slices, materialized so the sampled boundaries are stable across reads."""
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn(_SLICE_COL, F.spark_partition_id()))


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _within_slice_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return Window.partitionBy(*keys, _SLICE_COL).orderBy(*order_by)


def _cross_slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(_SLICE_COL)


def _compute_slice_corrections(
    summary: DataFrame, keys: Sequence[str], columns: Mapping[str, Column]
) -> DataFrame:
    """Evaluate ``columns`` on a per-group, per-slice ``summary``, keeping multi-slice groups only."""
    n_slices = F.count("*").over(_unbounded_frame(_cross_slice_window(keys)))
    return (
        summary.withColumns({**columns, "_n_slices": n_slices})
        .filter(F.col("_n_slices") > 1)
        .select(*keys, _SLICE_COL, *columns)
    )


def _join_corrections(
    df: DataFrame, corrections: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast-join the corrections, which are null for groups contained in a single slice."""
    return skew_safe_join(
        df, F.broadcast(corrections), [*keys, _SLICE_COL], null_safe=True
    )


def _sum_other_slices(
    summary: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """For each slice, sum each column over the group's preceding slices and all its other slices."""
    cross_window = _cross_slice_window(keys)
    columns = {
        f"{prefix}_{name}": F.sum(name).over(frame(cross_window)) - F.col(name)
        for prefix, frame in (
            ("_earlier", _running_frame),
            ("_other", _unbounded_frame),
        )
        for name in sum_cols
    }
    return _compute_slice_corrections(summary, keys, columns)


def _null_to_zero(column: str) -> Column:
    return F.coalesce(column, F.lit(0))


def running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a running total and a group total for each named amount, treating null as 0.

    ``<name>`` is the group's cumulative sum including the current row, and ``<name>_overall`` is
    the sum over the whole group. ``order_by`` should have no ties.
    """
    sliced = _range_partition(df, keys, order_by).withColumns(
        {name: F.coalesce(amount, F.lit(0)) for name, amount in amounts.items()}
    )
    slice_window = _within_slice_window(keys, order_by)
    local_sums, totals = {}, []
    for name in amounts:
        overall_col = f"{name}_overall"
        local_sums[name] = F.sum(name).over(_running_frame(slice_window))
        local_sums[overall_col] = F.sum(name).over(_unbounded_frame(slice_window))
        totals.append((F.col(name) + _null_to_zero(f"_earlier_{name}")).alias(name))
        totals.append(
            (F.col(overall_col) + _null_to_zero(f"_other_{name}")).alias(overall_col)
        )
    summary = sliced.groupBy(*keys, _SLICE_COL).agg(
        *[F.sum(name).alias(name) for name in amounts]
    )
    corrections = _sum_other_slices(summary, keys, list(amounts))
    return _join_corrections(sliced.withColumns(local_sums), corrections, keys).select(
        *df.columns, *totals
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group, as a long."""
    return running_totals(df, {output_col: F.lit(1)}, order_by, keys).drop(
        f"{output_col}_overall"
    )


def with_ascending_id(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Materialize ``df`` with unique long IDs in ``order_by`` order, consecutive within each slice."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(ordered.withColumn(output_col, F.monotonically_increasing_id()))


def with_rank(
    df: DataFrame,
    output_col: str,
    descending: Mapping[str, bool],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add each row's rank within its group. Tied rows share the minimum rank.

    ``descending`` maps each ranking column to whether it sorts descending. Ties are pre-aggregated
    and ranked as one row, so a very frequent value costs no more than any other.
    """
    order_by = [
        F.desc(column) if desc else F.asc(column) for column, desc in descending.items()
    ]
    df = materialize(df)
    tie_counts = df.groupBy(*keys, *descending).agg(F.count("*").alias("_n_tied"))
    ranks = running_totals(
        tie_counts, {"_through": F.col("_n_tied")}, order_by, keys
    ).select(
        *keys, *descending, (F.col("_through") - F.col("_n_tied") + 1).alias(output_col)
    )
    return skew_safe_join(df, ranks, [*keys, *descending], null_safe=True)


def with_lag(
    df: DataFrame,
    value_col: str,
    output_col: str,
    order_by: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Add ``output_col``: the previous row's ``value_col``, or null for a group's first row."""
    sliced = _range_partition(df, keys, order_by)
    slice_window = _within_slice_window(keys, order_by)
    lagged = sliced.withColumns(
        {
            output_col: F.lag(value_col).over(slice_window),
            "_opens_slice": F.row_number().over(slice_window) == 1,
        }
    )
    summary = sliced.groupBy(*keys, _SLICE_COL).agg(
        F.max_by(value_col, F.struct(*order_by)).alias("_last")
    )
    boundary_lag = {"_carried": F.lag("_last").over(_cross_slice_window(keys))}
    previous = F.when(F.col("_opens_slice"), F.col("_carried")).otherwise(
        F.col(output_col)
    )
    corrected = _join_corrections(
        lagged, _compute_slice_corrections(summary, keys, boundary_lag), keys
    )
    return corrected.select(*df.columns, previous.alias(output_col))


def collapse_consecutive_runs(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Collapse consecutive rows with equal ``value_cols`` into one row per run (gaps and islands).

    Returns the keys, ``run`` (1-based within the group), the value columns, ``n_rows``, and the
    structs ``first`` and ``last`` with the ``order_by`` columns of the run's first and last row.
    """
    sliced = _range_partition(
        df.select(*keys, *order_by, F.struct(*value_cols).alias("_value")),
        keys,
        order_by,
    )
    slice_window = _within_slice_window(keys, order_by)
    cross_window = _cross_slice_window(keys)

    is_run_start = ~F.col("_value").eqNullSafe(F.lag("_value").over(slice_window))
    partial_runs = materialize(
        sliced.withColumn("_starts", is_run_start.cast("int"))
        .withColumn("run", F.sum("_starts").over(_running_frame(slice_window)))
        .groupBy(*keys, _SLICE_COL, "run", "_value")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(F.struct(*order_by)).alias("first"),
            F.max(F.struct(*order_by)).alias("last"),
        )
    )

    # If a slice's first value equals the previous slice's last, the run continues and counts once.
    summary = partial_runs.groupBy(*keys, _SLICE_COL).agg(
        F.max("run").alias("_n_runs"),
        F.min_by("_value", "run").alias("_opening"),
        F.max_by("_value", "run").alias("_closing"),
    )
    continues_run = (
        F.col("_opening").eqNullSafe(F.lag("_closing").over(cross_window)).cast("int")
    )
    summary = summary.withColumn("_n_new", F.col("_n_runs") - continues_run)
    run_offsets = {
        "_earlier": F.sum("_n_new").over(_running_frame(cross_window))
        - F.col("_n_runs")
    }
    return (
        _join_corrections(
            partial_runs, _compute_slice_corrections(summary, keys, run_offsets), keys
        )
        .groupBy(
            *keys, (F.col("run") + _null_to_zero("_earlier")).alias("run"), "_value"
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .select(*keys, "run", "_value.*", "n_rows", "first", "last")
    )
