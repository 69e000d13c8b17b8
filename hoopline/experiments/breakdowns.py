"""Break down experiment predictions by player attributes from the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.experiments.evaluation import deduplicate_records
from hoopline.functions.scores import is_class
from hoopline.operators.joins import skew_safe_join

_PLAYER_KEY = ("site", "id")
_TEAM_KEY = ("site", "team_code")


def accuracy_by_position(holdout_log: DataFrame, players: DataFrame) -> DataFrame:
    """Compute accuracy per run and position, using each player's alphabetically first position."""
    valid_records = holdout_log.filter(is_class("label") & is_class("prediction"))
    positions = players.groupBy(*_PLAYER_KEY).agg(F.min("position").alias("position"))
    return (
        skew_safe_join(
            deduplicate_records(valid_records, *_PLAYER_KEY, "label", "prediction"),
            positions,
            _PLAYER_KEY,
        )
        .groupBy("run_id", "position")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("label") == F.col("prediction")).alias("n_correct"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n"))
    )


def team_votes(
    holdout_log: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return the majority player prediction per run and team, with the actual playoff flag."""
    player_votes = (
        deduplicate_records(
            holdout_log.filter(is_class("prediction")), *_PLAYER_KEY, "prediction"
        )
        .groupBy("run_id", *_PLAYER_KEY)
        .agg(
            F.count("*").alias("n_votes"),
            F.count_if(F.col("prediction") == 1).alias("n_yes"),
        )
    )
    memberships = players.select(*_PLAYER_KEY, "team_code").dropna().distinct()
    forecasts = (
        skew_safe_join(player_votes, memberships, _PLAYER_KEY, "inner")
        .groupBy("run_id", *_TEAM_KEY)
        .agg(F.sum("n_votes").alias("n_votes"), F.sum("n_yes").alias("n_yes"))
        .withColumn("forecast", (2 * F.col("n_yes") > F.col("n_votes")).cast("int"))
    )
    return skew_safe_join(
        forecasts,
        teams.groupBy(*_TEAM_KEY).agg(F.max("playoff").alias("playoff")),
        _TEAM_KEY,
    )
