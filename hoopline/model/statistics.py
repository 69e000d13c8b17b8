"""Exploratory analysis of the 32 statistics. Missing and non-finite values are treated as 0."""

import math
from itertools import combinations

from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.functions.missing import finite_or_zero_array
from hoopline.model.components import SCALED_COL, fit_scaler
from hoopline.model.features import label, position, with_stats
from hoopline.operators.joins import broadcast_if_small, skew_safe_join
from hoopline.operators.reshape import fill_with_zero
from hoopline.schemas import (
    DOUBLE,
    INT,
    SEASON_STATS,
    STATS,
    TEXT,
    WIDE_STATS,
    schema_of,
)
from hoopline.sources.tables import create_local_df

# Maximum rank error of a bin edge, as a fraction of the row count.
_QUANTILE_RELATIVE_ERROR = 0.0002


def _stddev_or_null(col_name: str) -> Column:
    """Return the sample standard deviation, or null if all values are equal."""
    return F.when(F.min(col_name) < F.max(col_name), F.stddev_samp(col_name))


def position_z_scores(entries: DataFrame) -> DataFrame:
    """Compute z-scores of each entry's season statistics within its position."""
    stats_df = entries.select(
        "entry_id",
        position().alias("pos"),
        finite_or_zero_array(SEASON_STATS).alias("stats"),
    )
    summary = F.struct(
        "slot", F.avg("value").alias("mean"), _stddev_or_null("value").alias("spread")
    )
    position_stats_df = (
        stats_df.select("pos", F.posexplode_outer("stats").alias("slot", "value"))
        .groupBy("pos", "slot")
        .agg(F.count("*").alias("n"), summary.alias("norm"))
        .groupBy("pos")
        .agg(
            F.max("n").alias("n_peers"),
            F.sort_array(F.collect_list("norm")).alias("norms"),
        )
    )

    def z_score(value: Column, baseline: Column) -> Column:
        return F.coalesce(
            F.try_divide(value - baseline["mean"], baseline["spread"]), F.lit(0.0)
        )

    score_exprs = [
        f"scores[{index}] AS {stat}_score" for index, stat in enumerate(STATS)
    ]
    return (
        skew_safe_join(stats_df, broadcast_if_small(position_stats_df), ["pos"])
        .withColumn("scores", F.zip_with("stats", "norms", z_score))
        .selectExpr("entry_id", "pos", "n_peers", *score_exprs)
    )


def playoff_effect_sizes(entries: DataFrame) -> DataFrame:
    """Compute each statistic's standardised mean difference between playoff and other players."""
    groups = {"playoff": F.col("label") == 1, "rest": F.col("label") == 0}
    values = F.posexplode(finite_or_zero_array(WIDE_STATS)).alias("slot", "value")
    summary_df = (
        entries.select(label().alias("label"), values)
        .groupBy("slot")
        .agg(
            *[
                F.count_if(condition).alias(f"n_{name}")
                for name, condition in groups.items()
            ],
            *[
                F.avg(F.when(condition, F.col("value"))).alias(f"mean_{name}")
                for name, condition in groups.items()
            ],
            _stddev_or_null("value").alias("spread"),
        )
    )
    stat_names_df = create_local_df(
        entries.sparkSession, enumerate(WIDE_STATS), schema_of(slot=INT, stat=TEXT)
    )
    return (
        stat_names_df.join(summary_df, "slot", "left")
        .fillna(0, ["n_playoff", "n_rest"])
        .withColumn(
            "gap", F.try_divide(F.col("mean_playoff") - F.col("mean_rest"), "spread")
        )
        .drop("slot", "spread")
    )


def correlations(entries: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of statistics; null if either is constant.

    The statistics are scaled first because MLlib treats very small variances as zero.
    """
    stats_df = with_stats(entries).select("stats")
    matrix = None
    if len(stats_df.select().take(2)) == 2:
        matrix = (
            Correlation.corr(fit_scaler(stats_df).transform(stats_df), SCALED_COL)
            .first()[0]
            .toArray()
        )

    def get_correlation(a: int, b: int) -> float | None:
        is_undefined = matrix is None or math.isnan(matrix[a, b])
        return None if is_undefined else max(-1.0, min(1.0, float(matrix[a, b])))

    pairs = combinations(range(len(WIDE_STATS)), 2)
    return create_local_df(
        entries.sparkSession,
        [(WIDE_STATS[a], WIDE_STATS[b], get_correlation(a, b)) for a, b in pairs],
        schema_of(stat_a=TEXT, stat_b=TEXT, correlation=DOUBLE),
    )


def bin_edges(entries: DataFrame, n_bins: int) -> DataFrame:
    """Approximate the inner edges of equal-frequency bins for each statistic in a single pass."""
    probabilities = [edge / n_bins for edge in range(1, n_bins)]
    filled_df = fill_with_zero(entries.select(*WIDE_STATS))
    quantiles = filled_df.approxQuantile(
        WIDE_STATS, probabilities, _QUANTILE_RELATIVE_ERROR
    )
    rows = [
        (stat, edge, value)
        for stat, values in zip(WIDE_STATS, quantiles)
        for edge, value in enumerate(values, start=1)
    ]
    return create_local_df(
        entries.sparkSession, rows, schema_of(stat=TEXT, edge=INT, value=DOUBLE)
    )
