"""Build training rows from historical rosters with point-in-time player statistics.

The career row on a player page covers all seasons to date, so joining it to an earlier roster would
leak future data into the features. Career statistics are computed from the season rows instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.extract.player_pages import EVERY_SEASON, season_lists
from hoopline.extract.players import labelled_rosters
from hoopline.extract.rosters import ROSTER_LINES
from hoopline.extract.standings import TEAM_EXTRACTORS
from hoopline.functions.arrays import first_or_default
from hoopline.operators.joins import skew_safe_join
from hoopline.schemas import DOUBLE, GAME_COUNTS, LONG, STATS, schema_of

FEATURE_EXTRACTORS = (*TEAM_EXTRACTORS, ROSTER_LINES, EVERY_SEASON)

_TOTALS_SCHEMA = schema_of(
    **{stat: LONG if stat in GAME_COUNTS else DOUBLE for stat in STATS}
)


def _sum_stat_lines(stat_lines: Column) -> Column:
    """Return a struct of total game counts and games-weighted sums of the other statistics."""

    def accumulate(acc: Column, row: Column) -> Column:
        terms = {s: row[s] if s in GAME_COUNTS else row[s] * row["g"] for s in STATS}
        return F.struct(*[F.try_add(acc[s], terms[s]).alias(s) for s in STATS])

    return F.aggregate(
        stat_lines, F.struct(*[F.lit(0)] * len(STATS)).cast(_TOTALS_SCHEMA), accumulate
    )


def _career_stat(totals: Column, stat: str) -> Column:
    if stat in GAME_COUNTS:
        return totals[stat]
    return F.when(totals["g"] == 0, 0.0).otherwise(totals[stat] / totals["g"])


def season_features(pages: DataFrame) -> DataFrame:
    """Return labelled roster rows with ``n_seasons`` and 32 statistics.

    Requires ``FEATURE_EXTRACTORS``. Season statistics come from the roster's season. Career
    statistics cover that season and all earlier ones, across teams: game counts are summed, and the
    rest are games-weighted averages. Values default to zero when there is no page, no season row or
    no games played. Sums that overflow 64 bits are null.

    Each player's seasons are stored in one array, so this is a single equi-join with no fan-out.
    """
    rosters = labelled_rosters(pages).drop("name")
    season = F.col("season")
    seasons = F.coalesce(EVERY_SEASON.column, F.array())
    seasons_to_date = F.filter(seasons, lambda row: row["season"] <= season)
    season_row = first_or_default(
        F.filter(seasons, lambda row: row["season"] == season)
    )
    roster_stats = skew_safe_join(
        rosters, season_lists(pages), ["site", "link"]
    ).select(
        *rosters.columns,
        F.size(seasons_to_date).cast("long").alias("n_seasons"),
        season_row["stats"].alias("played"),
        _sum_stat_lines(seasons_to_date["stats"]).alias("totals"),
    )
    return roster_stats.select(
        *rosters.columns,
        "n_seasons",
        *[
            F.coalesce(F.col("played")[stat], F.lit(0)).alias(f"{stat}_season")
            for stat in STATS
        ],
        *[
            _career_stat(F.col("totals"), stat).alias(f"{stat}_career")
            for stat in STATS
        ],
    )
