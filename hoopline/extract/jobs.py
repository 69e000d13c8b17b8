"""Jobs that extract typed tables from the current pages in ``site_pages``."""

from pyspark.sql import DataFrame, SparkSession

from hoopline.extract import (
    contracts,
    pages,
    player_pages,
    players,
    rosters,
    standings,
    validation,
)
from hoopline.extract.pages import Extractor, extract_current_versions
from hoopline.schemas import DEFAULT_SEASON
from hoopline.sources.scratch import materialize
from hoopline.sources.tables import read_fetches, read_input


def _extract_current_pages(
    spark: SparkSession, data_dir: str, *extractors: Extractor
) -> DataFrame:
    return extract_current_versions(read_fetches(spark, data_dir), *extractors)


def page_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's HTML body and flag whether it is complete."""
    return pages.page_bodies(
        extract_current_versions(read_input(spark, data_dir, "site_pages"), pages.BODY)
    )


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links in document order, with their target, text, stem and code."""
    return pages.page_links(_extract_current_pages(spark, data_dir, pages.LINKS))


def extract_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each team's name, win-loss record and position on its league's standings page."""
    fetches = read_input(spark, data_dir, "site_pages")
    return standings.standings(
        extract_current_versions(fetches, standings.STANDINGS_LINES)
    )


def extract_playoff_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the playoff teams for each league and season."""
    fetches = read_input(spark, data_dir, "site_pages")
    return standings.playoff_teams(
        extract_current_versions(fetches, standings.PLAYOFF_NAMES)
    )


def extract_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed roster rows for each team and season."""
    return rosters.roster_lines(
        _extract_current_pages(spark, data_dir, rosters.ROSTER_LINES)
    )


def conference_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each roster page lists its team in the Eastern Conference."""
    return rosters.conference_flags(
        _extract_current_pages(spark, data_dir, rosters.CONFERENCE)
    )


def extract_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the guaranteed amount from the last contract row for each player name."""
    current_pages = materialize(
        _extract_current_pages(spark, data_dir, *contracts.CONTRACT_READINGS)
    )
    return contracts.guarantees(current_pages)


def extract_season_stats(
    spark: SparkSession, data_dir: str, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Extract each player's 16 season statistics and flag whether they played that season."""
    extractors = player_pages.season_readings(season)
    return player_pages.season_stats(
        _extract_current_pages(spark, data_dir, *extractors)
    )


def extract_career_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each player's 16 career statistics."""
    return player_pages.career_stats(
        _extract_current_pages(spark, data_dir, player_pages.CAREER_LINE)
    )


def season_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each player's team and statistics for every season on their page."""
    return player_pages.season_history(
        _extract_current_pages(spark, data_dir, player_pages.EVERY_SEASON)
    )


def career_games_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each player's career row against their season rows."""
    current_pages = _extract_current_pages(
        spark, data_dir, player_pages.CAREER_LINE, player_pages.EVERY_SEASON
    )
    return player_pages.career_against_seasons(current_pages)


def namesake_contract_audit(
    spark: SparkSession, data_dir: str, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Find players assigned the wrong amount because contracts are joined on name."""
    current_pages = _extract_current_pages(
        spark, data_dir, *contracts.CONTRACT_READINGS, rosters.ROSTER_LINES
    )
    return players.contract_mismatches(materialize(current_pages), season)


def malformed_cell_report(
    spark: SparkSession, data_dir: str, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Report missing or malformed numeric values that extraction would default to zero."""
    return validation.bad_cells(
        _extract_current_pages(spark, data_dir, validation.bad_cells_reading(season))
    )
