"""Young scouting targets for the position where each team has the fewest players."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.missing import finite_or_zero
from hoopline.operators.joins import skew_safe_join
from hoopline.operators.selection import top_k_per_group

POSITIONS = ("C", "PF", "PG", "SF", "SG")


def _lowest_depth_positions(player_stage: DataFrame) -> DataFrame:
    position_counts = [
        F.struct(F.count_if(F.col("pos") == pos).alias("n"), F.lit(pos).alias("pos"))
        for pos in POSITIONS
    ]
    needed_pos = F.least(*position_counts)["pos"]
    return player_stage.groupBy("site", "team").agg(needed_pos.alias("needed_pos"))


def scouting_targets(player_stage: DataFrame, k: int, max_age: int) -> DataFrame:
    """Return the top ``k`` young scorers on other teams at each team's lowest-depth position.

    Candidates are pruned to avoid joining every team to all of them. After limiting each team to
    its top ``k``, a league's top ``2k`` at a position contain the top ``k`` outside any one team.
    """
    order_by = [F.desc("pts_career"), F.asc("entry_id")]
    position_key = ["site", "needed_pos"]
    eligible = player_stage.filter(
        F.col("pos").isin(*POSITIONS) & (F.col("age") <= max_age)
    )
    candidates = eligible.select(
        "site",
        F.col("pos").alias("needed_pos"),
        "entry_id",
        "name",
        F.col("team").alias("from_team"),
        finite_or_zero(F.col("pts_career")).alias("pts_career"),
        "guaranteed",
    )
    top_per_team = top_k_per_group(
        candidates, [*position_key, "from_team"], order_by, k
    )
    shortlist = top_k_per_group(top_per_team, position_key, order_by, 2 * k)
    matches = skew_safe_join(
        _lowest_depth_positions(player_stage), shortlist, position_key, "inner"
    )
    external_matches = matches.filter(F.col("from_team") != F.col("team"))
    return top_k_per_group(external_matches, ["site", "team"], order_by, k).select(
        "site", "team", "place", *candidates.drop("site").columns
    )
