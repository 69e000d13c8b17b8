"""Find groups of teams connected by shared players.

A player listed with n teams creates O(n^2) team pairs, but connected components need only n edges.
Direct partners are counted with bitmaps. The bitmaps of hub players (those listed with many teams)
are merged once for all teams that have the same hub players.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.operators.graph import connected_components
from hoopline.operators.joins import skew_safe_join
from hoopline.operators.ordered import with_ascending_id
from hoopline.rosters.lines import PLAYER_KEY, filter_player_lines
from hoopline.sources.scratch import materialize

_WORD_BITS = 64


def _multi_team_listings(lines: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per multi-team player and team node, with ``n_teams`` and ``first_node``."""
    listings = filter_player_lines(lines).select(*PLAYER_KEY, "team").distinct()
    listings = skew_safe_join(listings, teams, ["site", "team"], "inner").drop("team")
    counts = listings.groupBy(*PLAYER_KEY).agg(
        F.count("*").alias("n_teams"), F.min("node").alias("first_node")
    )
    return materialize(
        skew_safe_join(listings, counts.filter("n_teams > 1"), PLAYER_KEY, "inner")
    )


def _build_team_bitmaps(listings: DataFrame) -> DataFrame:
    """Encode each player's teams as a sparse bitmap, with one row per 64-bit word."""
    bit_offset = (F.col("node") % _WORD_BITS).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    word_index = F.expr(f"node div {_WORD_BITS}").alias("word")
    return listings.groupBy(*PLAYER_KEY, word_index).agg(F.bit_or(mask).alias("bits"))


def _group_teams_by_hub_players(listings: DataFrame) -> DataFrame:
    """Return each team's highest-degree player and its hub group's representative, ``head``.

    A player's degree is their number of teams, and a hub player has a degree above ``_WORD_BITS``.
    Teams with the same highest-degree player and the same set of hub players form a hub group.
    The sets are compared by a 128-bit digest.
    """
    is_hub = F.col("n_teams") > _WORD_BITS
    digest = [
        F.bit_xor(F.when(is_hub, F.xxhash64(F.lit(seed), "link"))) for seed in range(2)
    ]
    teams = (
        listings.groupBy("site", "node")
        .agg(
            F.max(F.struct("n_teams", "link")).alias("widest"),
            F.array(*digest).alias("wide"),
        )
        .select("site", "node", "widest.*", "wide")
    )
    group_keys = [*PLAYER_KEY, "wide"]
    representatives = teams.groupBy(*group_keys).agg(F.min("node").alias("head"))
    return materialize(
        skew_safe_join(teams, representatives, group_keys, "inner").drop("wide")
    )


def _remaining_player_bitmaps(
    listings: DataFrame, hub_groups: DataFrame, bitmaps: DataFrame
) -> DataFrame:
    """Return the bitmap words of each team's players, excluding its highest-degree player.

    Hub players are included only for the representative of each hub group.
    """
    joined = listings.join(
        hub_groups.select("node", "head", F.col("link").alias("widest")), "node"
    )
    joined = joined.withColumn("is_wide", F.col("n_teams") > _WORD_BITS)
    remaining = joined.filter("link != widest AND (node = head OR NOT is_wide)")
    return skew_safe_join(remaining, bitmaps, PLAYER_KEY, "inner")


def _count_partners(listings: DataFrame) -> DataFrame:
    """Count the other teams that share a player with each team.

    The count sums three disjoint sets: the highest-degree player's other teams (taken directly from
    ``n_teams``), additional teams from hub players, and any further teams from non-hub players.
    """

    def and_not(bits: str, mask: str) -> Column:
        return F.col(bits).bitwiseAND(F.bitwise_not(F.coalesce(mask, F.lit(0))))

    def count_set_bits(
        words: DataFrame, key: str, bits: Column | str, alias: str
    ) -> DataFrame:
        return words.groupBy(key).agg(F.sum(F.bit_count(bits)).alias(alias))

    bitmaps = _build_team_bitmaps(listings)
    hub_groups = _group_teams_by_hub_players(listings)
    partner_words = (
        _remaining_player_bitmaps(listings, hub_groups, bitmaps)
        .groupBy(
            "site", F.col("widest").alias("link"), "node", "head", "is_wide", "word"
        )
        .agg(F.bit_or("bits").alias("new"))
    )
    partner_words = skew_safe_join(partner_words, bitmaps, [*PLAYER_KEY, "word"])
    partner_words = materialize(partner_words.withColumn("new", and_not("new", "bits")))
    hub_words = partner_words.filter("is_wide").select(
        "head", "word", F.col("new").alias("shared")
    )
    non_hub_words = skew_safe_join(
        partner_words.filter("NOT is_wide"), hub_words, ["head", "word"]
    )
    return (
        skew_safe_join(
            hub_groups,
            count_set_bits(hub_words, "head", "shared", "n_shared"),
            ["head"],
        )
        .join(
            count_set_bits(non_hub_words, "node", and_not("new", "shared"), "n_own"),
            "node",
            "left",
        )
        .fillna(0)
        .selectExpr("node", "n_teams - 1 + n_shared + n_own AS n_partners")
    )


def transfer_groups(lines: DataFrame) -> DataFrame:
    """Return each team's connected component and number of direct partners."""
    teams = with_ascending_id(
        lines.select("site", "team").distinct(), "node", ["site", "team"]
    )
    listings = _multi_team_listings(lines, teams)
    components = connected_components(
        listings.select("node", "first_node").toDF("a", "b")
    )
    members = teams.join(components, "node", "left")
    members = materialize(
        members.withColumn("component", F.coalesce("component", "node"))
    )
    groups = members.groupBy("component").agg(
        F.min("team").alias("group_team"), F.count("*").alias("group_size")
    )
    return (
        skew_safe_join(members, groups, ["component"])
        .join(_count_partners(listings), "node", "left")
        .fillna({"n_partners": 0})
        .select("site", "team", "group_team", "group_size", "n_partners")
    )
