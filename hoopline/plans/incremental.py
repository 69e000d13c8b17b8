"""Incremental updates to the wide player table without reparsing pages.

The parsed data (*readings*) of each page's latest version is stored alongside the table. New fetches
are upserted into those readings, which are then used to rebuild the players of the affected sites.
Whole sites are rebuilt because one standings or contracts page can change players on any team.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.extract.pages import (
    FETCH_ORDER,
    Extractor,
    filter_by_seasons,
    extract_all_versions,
)
from hoopline.extract.players import ENTRY_KEY, player_readings, wide_players
from hoopline.extract.standings import TEAM_EXTRACTORS
from hoopline.functions import urls
from hoopline.operators.joins import broadcast_if_small, skew_safe_join
from hoopline.operators.selection import last_per_key
from hoopline.plans.stages import season_pages, team_table
from hoopline.schemas import WIDE_PLAYERS_SCHEMA
from hoopline.sources.keyed_table import KeyedTable
from hoopline.sources.scratch import materialize

# Maps report names to the source columns whose old and new values appear in the change report.
_CHANGE_REPORT_COLUMNS = {"link": "link", "guaranteed": "guaranteed", "g": "g_season"}


def open_players_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Open the wide player table that ``merge_fetches`` maintains under ``base_dir``."""
    return KeyedTable(spark, f"{base_dir}/players", WIDE_PLAYERS_SCHEMA, ENTRY_KEY)


def players_table_exists(spark: SparkSession, base_dir: str) -> bool:
    """Return whether the player table exists under ``base_dir``."""
    return open_players_table(spark, base_dir).version() is not None


def _diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the keys whose rows differ, with both rows as the structs ``old`` and ``new``."""
    row = F.struct(*WIDE_PLAYERS_SCHEMA.names)
    joined = old.select(*ENTRY_KEY, row.alias("old")).join(
        new.select(*ENTRY_KEY, row.alias("new")), list(ENTRY_KEY), "full"
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new")))


def _build_change_report(changes: DataFrame) -> DataFrame:
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    value_cols = [
        F.col(side)[column].alias(f"{side}_{name}")
        for name, column in _CHANGE_REPORT_COLUMNS.items()
        for side in ("old", "new")
    ]
    return changes.select(*ENTRY_KEY, change_type.alias("change"), *value_cols)


def _season_readings(season: int) -> tuple[Extractor, ...]:
    return tuple(dict.fromkeys((*TEAM_EXTRACTORS, *player_readings(season))))


def _parse_latest_pages(
    fetches: DataFrame, base_dir: str, season: int
) -> tuple[DataFrame, KeyedTable]:
    """Parse the latest fetch of each page and return the readings with their target table."""
    pages = season_pages(fetches, season, *_season_readings(season))
    pages = pages.withColumn("site", urls.site_of(F.col("url")))
    return pages, _open_readings_table(pages, base_dir)


def _open_readings_table(template_df: DataFrame, base_dir: str) -> KeyedTable:
    return KeyedTable(
        template_df.sparkSession, f"{base_dir}/readings", template_df.schema, ["url"]
    )


def filter_new_fetches(fetches: DataFrame, base_dir: str, season: int) -> DataFrame:
    """Return fetches newer than the stored version of their page, regardless of their age.

    Only version metadata columns are compared, so no pages are parsed.
    """
    version_cols = ["url", *FETCH_ORDER]
    incoming = extract_all_versions(
        filter_by_seasons(fetches, season), *_season_readings(season)
    ).select(*version_cols)
    stored = (
        _open_readings_table(incoming, base_dir)
        .read()
        .withColumn("stored", F.lit(True))
    )
    versions = stored.unionByName(incoming.withColumn("stored", F.lit(False)))
    latest = last_per_key(versions, ["url"], [*FETCH_ORDER, "stored"])
    new_fetch_ids = broadcast_if_small(
        latest.filter(~F.col("stored")).select("fetch_id")
    )
    # The log is in arrival order, so this lower bound lets the scan skip already processed files.
    min_fetch_id = new_fetch_ids.agg(F.min("fetch_id")).first()[0]
    return fetches.filter(F.col("fetch_id") >= min_fetch_id).join(
        new_fetch_ids, "fetch_id", "left_semi"
    )


def create_players_table(fetches: DataFrame, base_dir: str, season: int) -> None:
    """Fully rebuild the table under ``base_dir``. It is created only after its readings are stored."""
    pages, readings = _parse_latest_pages(fetches, base_dir, season)
    readings.replace(pages)
    players = wide_players(pages, team_table(pages, season), season)
    open_players_table(fetches.sparkSession, base_dir).replace(players)


def merge_fetches(fetches: DataFrame, base_dir: str, season: int) -> DataFrame:
    """Merge changes from ``fetches`` into the table under ``base_dir`` and return a change report.

    Fetches that were already processed, or are older than the stored version of their page, have
    no effect. After a failure, retry with the same fetches.
    """
    incoming, readings = _parse_latest_pages(fetches, base_dir, season)
    players = open_players_table(fetches.sparkSession, base_dir)
    affected_sites = broadcast_if_small(incoming.select("site").distinct())

    def read_affected_sites(table: KeyedTable) -> DataFrame:
        return skew_safe_join(table.read(), affected_sites, ["site"], "left_semi")

    versions = read_affected_sites(readings).withColumn("stored", F.lit(True))
    versions = versions.unionByName(incoming.withColumn("stored", F.lit(False)))
    pages = materialize(last_per_key(versions, ["url"], [*FETCH_ORDER, "stored"]))
    rebuilt = wide_players(pages, team_table(pages, season), season)
    changes = materialize(_diff_rows(read_affected_sites(players), rebuilt))

    is_deleted = F.isnull("new")
    players.merge(
        changes.filter(~is_deleted).select("new.*"), removed=changes.filter(is_deleted)
    )
    readings.merge(pages.filter(~F.col("stored")))
    return _build_change_report(changes)
