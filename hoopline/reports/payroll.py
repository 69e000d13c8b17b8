"""Guaranteed salary aggregated by team, position, conference and league."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.operators.ordered import running_totals

_TEAM_KEY = ("site", "team")


def team_payroll(team_stage: DataFrame, player_stage: DataFrame) -> DataFrame:
    """Compute each team's payroll, salary distribution and cost per win.

    The exact median is computed from cumulative counts. Spark's built-in median would collect all
    of a team's amounts in one task, and the pool of unsigned players is too large for that.
    """
    amount = F.col("amount")
    frequency = F.col("n_equal")
    by_amount = player_stage.groupBy(
        *_TEAM_KEY, F.coalesce("guaranteed", F.lit(0)).alias("amount")
    )
    cumulative_counts = running_totals(
        by_amount.agg(F.count("*").alias("n_equal")),
        {"n": frequency},
        [amount],
        _TEAM_KEY,
    )

    def amount_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("n") >= rank, amount)).cast("double")

    midpoint = F.col("n_overall") / 2
    payrolls = cumulative_counts.groupBy(*_TEAM_KEY).agg(
        F.sum(frequency).alias("n_entries"),
        F.sum(amount * frequency).alias("payroll"),
        F.max(amount).alias("largest"),
        ((amount_at_rank(midpoint) + amount_at_rank(midpoint + 0.5)) / 2).alias(
            "median_guaranteed"
        ),
    )
    return (
        team_stage.join(payrolls, list(_TEAM_KEY), "left")
        .fillna(0, ["n_entries", "payroll"])
        .select(
            *_TEAM_KEY,
            "name",
            "win",
            "in_playoff",
            "n_entries",
            "payroll",
            "median_guaranteed",
            F.try_divide("largest", "payroll").alias("top_share"),
            F.try_divide("payroll", "win").alias("cost_per_win"),
        )
    )


def payroll_rollup(player_stage: DataFrame) -> DataFrame:
    """Roll up entries, players and payroll by position, with conference, site and grand totals."""
    level = (
        F.when(F.grouping("site") == 1, "all")
        .when(F.grouping("is_eastern") == 1, "site")
        .when(F.grouping("pos") == 1, "conference")
        .otherwise("position")
    )
    totals = player_stage.rollup("site", "is_eastern", "pos").agg(
        level.alias("level"),
        F.count("*").alias("n_entries"),
        F.count_distinct("site", "link").alias("n_players"),
        F.sum(F.coalesce("guaranteed", F.lit(0))).alias("payroll"),
        (F.count_if(F.col("playoff") == 1) / F.count("*")).alias("playoff_share"),
    )
    return totals.select("level", *totals.drop("level").columns)
