"""Rankings within a league: teams by record, and players by improvement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.missing import is_finite
from hoopline.operators.joins import skew_safe_join
from hoopline.operators.ordered import with_rank
from hoopline.operators.selection import last_per_key


def conference_standings(teams: DataFrame) -> DataFrame:
    """Rank each team within its conference and check whether the rank matches its playoff flag.

    A conference is assumed to have as many playoff berths as it has playoff teams.
    """
    conference_key = ["site", "is_eastern"]
    wins = F.col("wins")
    in_playoff = F.col("playoff") == 1
    records = (
        teams.dropna(subset=["team_code", "wins", "loss", "is_eastern"])
        .select(*conference_key, "team_code", "wins", "loss", "playoff")
        .distinct()
    )
    berths = records.groupBy(*conference_key).agg(
        F.count_if(in_playoff).alias("berths")
    )
    ranked = with_rank(records, "place", {"wins": True, "loss": False}, conference_key)
    expected_in_playoff = F.col("place") <= F.col("berths")
    return skew_safe_join(ranked, berths, conference_key).select(
        *records.columns,
        F.col("place").cast("int"),
        F.try_divide(wins, wins.cast("double") + F.col("loss")).alias("win_rate"),
        expected_in_playoff.alias("expected"),
        (expected_in_playoff == in_playoff).alias("agrees"),
    )


def _scoring_stats(results: DataFrame, suffix: str) -> DataFrame:
    valid = results.filter(
        F.col("id").isNotNull() & (F.col("g") > 0) & is_finite(F.col("pts"))
    )
    deduped = last_per_key(
        valid.select("site", "id", "g", "pts"), ["site", "id"], ["g", "pts"]
    )
    return deduped.withColumnsRenamed({"g": f"g_{suffix}", "pts": f"pts_{suffix}"})


def season_vs_career(seasons: DataFrame, careers: DataFrame) -> DataFrame:
    """Rank each league's players by how far their season scoring exceeds their career average."""
    joined = _scoring_stats(seasons, "season").join(
        _scoring_stats(careers, "career"), ["site", "id"]
    )
    gains = joined.withColumn("gain", F.col("pts_season") - F.col("pts_career"))
    return with_rank(gains, "place", {"gain": True}, ["site"])
