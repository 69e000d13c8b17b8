"""Tables maintained incrementally from the crawler's fetch log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopline.extract.pages import (
    FETCH_ORDER,
    is_valid_fetch,
    filter_by_seasons,
    extract_current_versions,
    extract_all_versions,
)
from hoopline.extract.player_pages import season_readings, season_stats
from hoopline.extract.standings import TEAM_EXTRACTORS, teams_with_playoff_flag
from hoopline.functions import urls
from hoopline.schemas import TEAM_STAGE_SCHEMA, TIMESTAMP, schema_of
from hoopline.sources.keyed_table import KeyedTable
from hoopline.streaming.feeds import LiveTable, start_update_query, upsert_updates

_DATED_TEAMS_SCHEMA = StructType(
    TEAM_STAGE_SCHEMA.fields + schema_of(as_of=TIMESTAMP).fields
)


def follow_teams(
    fetches: DataFrame, folder: str, season: int, every: str | None = None
) -> LiveTable:
    """Incrementally maintain the team table.

    The state holds the rows extracted from each site's latest standings and playoffs pages. When
    either page arrives, the site's teams are rebuilt from both and replace its stored rows.
    """
    versions = extract_all_versions(
        filter_by_seasons(fetches, season), *TEAM_EXTRACTORS
    )
    page = F.struct(*versions.columns)
    sort_key = F.struct(*FETCH_ORDER)
    kinds = (urls.STANDINGS, urls.PLAYOFFS)
    latest_pages = [
        F.max_by(page, F.when(F.col("kind") == kind, sort_key)) for kind in kinds
    ]
    site = urls.site_of(F.col("url")).alias("site")
    pages_by_site = versions.groupBy(site).agg(F.array(*latest_pages).alias("pages"))
    table = KeyedTable(
        fetches.sparkSession, f"{folder}/table", _DATED_TEAMS_SCHEMA, ["site"]
    )

    def rebuild_teams(updated_sites: DataFrame, batch_id: int) -> None:
        teams = teams_with_playoff_flag(updated_sites.select(F.inline("pages")), season)
        table.merge(teams, removed=updated_sites, version=batch_id)

    return LiveTable(
        start_update_query(pages_by_site, rebuild_teams, folder, every), table.read
    )


def follow_season_stats(
    fetches: DataFrame, folder: str, season: int, every: str | None = None
) -> LiveTable:
    """Upsert each player's season statistics. The state holds extracted values, not raw pages."""
    stats = season_stats(
        extract_current_versions(fetches, *season_readings(season)), "fetch_id"
    )
    return upsert_updates(stats, ["site", "link"], folder, every)


def follow_fetch_health(
    fetches: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Count successful, throttled, not-found and other failed fetches per site and day."""
    outcome_conditions = {
        "n_good": is_valid_fetch(),
        "n_throttled": F.col("status") == 429,
        "n_not_found": F.col("status") == 404,
        "n_other": F.lit(True),
    }
    outcome = F.coalesce(
        *[F.when(condition, name) for name, condition in outcome_conditions.items()]
    )
    counts = (
        fetches.select(
            "fetch_id",
            urls.site_of(F.col("url")).alias("site"),
            F.to_date("fetched_at").alias("day"),
            outcome.alias("outcome"),
        )
        .dropDuplicates(["fetch_id"])
        .groupBy("site", "day")
        .agg(
            F.count("*").alias("n_fetches"),
            *[
                F.count_if(F.col("outcome") == name).alias(name)
                for name in outcome_conditions
            ],
        )
    )
    return upsert_updates(counts, ["site", "day"], folder, every)
