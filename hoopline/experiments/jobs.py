"""Jobs that log and evaluate runs using the ``holdout_log`` and ``experiment_runs`` tables."""

from pyspark.sql import DataFrame, SparkSession

from hoopline.experiments import breakdowns, evaluation, register
from hoopline.model.settings import DEFAULT_SETTINGS, ModelSettings
from hoopline.sources.scratch import resolve_output_folder
from hoopline.sources.tables import read_input, write_json_lines


def _read_holdout_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "holdout_log")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives and negatives for each run."""
    return evaluation.confusion_matrix(_read_holdout_log(spark, data_dir))


def binary_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each run's accuracy, precision, recall, F1 and weighted F1 as JSON Lines."""
    scores = evaluation.run_scores(_read_holdout_log(spark, data_dir))
    return write_json_lines(
        scores, f"{resolve_output_folder(spark, output)}/run_scores"
    )


def experiment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all runs, with their parameters, metrics and gain over the earliest scored run."""
    runs = read_input(spark, data_dir, "experiment_runs")
    return evaluation.leaderboard(runs, _read_holdout_log(spark, data_dir))


def log_experiment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_name: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train the playoff model on ``player_stage``, log the run, and return the leaderboard.

    The leaderboard covers new runs and those in ``data_dir``, which is read-only. New runs go to
    ``<output>/experiments``, which can be used as ``data_dir`` for the other jobs in this module.
    """
    experiments_dir = f"{resolve_output_folder(spark, output)}/experiments"
    staged_players = read_input(spark, data_dir, "player_stage")
    register.record_run(
        staged_players, settings, experiments_dir, run_name, earlier=[data_dir]
    )
    runs = register.read_experiment_table(
        spark, [data_dir, experiments_dir], "experiment_runs"
    )
    return evaluation.leaderboard(
        runs,
        register.read_experiment_table(
            spark, [data_dir, experiments_dir], "holdout_log"
        ),
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision and recall at every threshold, and its ROC AUC."""
    return evaluation.threshold_curve(_read_holdout_log(spark, data_dir))


def scores_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy by player position."""
    players = read_input(spark, data_dir, "players")
    return breakdowns.accuracy_by_position(_read_holdout_log(spark, data_dir), players)


def team_playoff_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate player predictions into a forecast per team, with the actual playoff flag."""
    players, teams = (
        read_input(spark, data_dir, name) for name in ("players", "teams")
    )
    return breakdowns.team_votes(_read_holdout_log(spark, data_dir), players, teams)
