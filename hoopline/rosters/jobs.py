"""Jobs that process the ``roster_lines`` feed."""

from pyspark.sql import DataFrame, SparkSession

from hoopline.rosters import archive, coverage, history, lines, transfers
from hoopline.schemas import DEFAULT_SEASON
from hoopline.sources.scratch import resolve_output_folder
from hoopline.sources.tables import read_input

# Maps each archive batch name to its source table and selected columns.
_ARCHIVED_BATCHES = {
    "stage": (
        "player_stage",
        ["site", "team", "playoff", "name", "link", "pos", "is_eastern"],
    ),
    "scrape": (
        "roster_lines",
        ["scraped_at", "site", "team", "link", "name", "number", "pos"],
    ),
}


def _read_roster_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "roster_lines")


def parse_roster_lines(
    spark: SparkSession, data_dir: str, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Deduplicate roster lines and parse their raw cells into typed columns."""
    return lines.parse_lines(_read_roster_lines(spark, data_dir).distinct(), season)


def latest_roster_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest line, ranked by the player's first appearance."""
    return history.latest_lines(_read_roster_lines(spark, data_dir))


def player_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's team stints with their validity intervals."""
    return history.team_stints(_read_roster_lines(spark, data_dir))


def transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of teams connected by shared players."""
    return transfers.transfer_groups(_read_roster_lines(spark, data_dir))


def distinct_players_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players scraped per day, per week and overall."""
    return coverage.estimate_distinct_players(_read_roster_lines(spark, data_dir))


def append_roster_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the staged rosters and the later scrapes in one table, matching columns by name."""
    path = f"{resolve_output_folder(spark, output)}/roster_archive"
    for batch, (table, columns) in _ARCHIVED_BATCHES.items():
        archive.append_batch(
            read_input(spark, data_dir, table).select(*columns), path, batch
        )
    return archive.read_archive(spark, path)


def upsert_players(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    season: int = DEFAULT_SEASON,
) -> DataFrame:
    """Write ``players`` to a keyed table, then upsert the scraped roster lines into it."""
    root = f"{resolve_output_folder(spark, output)}/merged_players"
    players = lines.store_players(read_input(spark, data_dir, "players"), root)
    lines.upsert_lines(players, _read_roster_lines(spark, data_dir), season)
    return players.read()
