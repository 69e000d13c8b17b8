"""Distinct player counts for roster scrapes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.rosters.lines import PLAYER_KEY, filter_player_lines

# 2^14 registers: a sketch takes at most 16 KB and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_distinct_players(lines: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct player counts per day, week and overall.

    A single scan builds one HyperLogLog sketch per day. The sketches are merged for longer periods.
    """
    daily_sketches = (
        filter_player_lines(lines)
        .groupBy(F.to_date("scraped_at").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64(*PLAYER_KEY), _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    periods = F.map_from_arrays(
        F.lit(["day", "week", "all"]),
        F.array("day", F.trunc("day", "week"), F.lit(None)),
    )
    return (
        daily_sketches.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("day")).alias("period_start"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_players"),
        )
        .drop("period")
    )
