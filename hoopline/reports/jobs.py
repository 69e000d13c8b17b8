"""Reporting jobs over the stage tables and the normalised tables."""

from pyspark.sql import DataFrame, SparkSession

from hoopline.operators.reshape import fill_with_zero, stack_tables
from hoopline.reports import guarantees, payroll, quality, rankings, scouting
from hoopline.sources.tables import read_input


def _read_players_and_careers(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_input(spark, data_dir, name)
        for name in ("players", "current_career_result")
    ]


def _read_stage_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_input(spark, data_dir, name)
        for name in ("team_stage", "player_stage")
    }


def top_guaranteed(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top players by guaranteed salary, with career games, experience and age."""
    return guarantees.top_guaranteed(*_read_players_and_careers(spark, data_dir), k)


def top_guaranteed_by_position(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top players by guaranteed salary for each league and position."""
    return guarantees.top_guaranteed_by_position(
        *_read_players_and_careers(spark, data_dir), k
    )


def guarantee_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all players by guaranteed salary, with the running total and cumulative share."""
    return guarantees.guarantee_ranking(*_read_players_and_careers(spark, data_dir))


def team_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's payroll with its wins and playoff flag."""
    return payroll.team_payroll(**_read_stage_tables(spark, data_dir))


def payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate player counts and payroll by league, conference and position, with subtotals."""
    return payroll.payroll_rollup(read_input(spark, data_dir, "player_stage"))


def scouting_targets(
    spark: SparkSession, data_dir: str, k: int = 3, max_age: int = 25
) -> DataFrame:
    """Find prospects on other teams for the position where each team has the fewest players."""
    return scouting.scouting_targets(
        read_input(spark, data_dir, "player_stage"), k, max_age
    )


def conference_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams within their conference and flag mismatches between rank and playoff status."""
    return rankings.conference_standings(read_input(spark, data_dir, "teams"))


def season_vs_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each league's players by their gain in points per game over their career average."""
    return rankings.season_vs_career(
        read_input(spark, data_dir, "current_season_result"),
        read_input(spark, data_dir, "current_career_result"),
    )


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide player table with missing and non-finite values replaced by zero."""
    return fill_with_zero(
        read_input(spark, data_dir, "player_stage"), count_as="n_filled"
    )


def stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both stage tables: their shape, and each column's missing values and range."""
    tables = _read_stage_tables(spark, data_dir)
    return stack_tables(
        {name: quality.profile_columns(table) for name, table in tables.items()}
    )


def stage_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team mismatches between the stage tables that would mislabel or drop rows downstream."""
    return quality.find_stage_mismatches(**_read_stage_tables(spark, data_dir))
