"""Jobs that stream an input table in about ``batches`` micro-batches and return the output table.

When rerun with the same ``output``, a job resumes from its checkpoint and ingests the files added
to the input table since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from hoopline.model.playoff import Holdout, PlayoffModel
from hoopline.model.settings import DEFAULT_SETTINGS, ModelSettings
from hoopline.schemas import DEFAULT_SEASON
from hoopline.sources.files import path_exists, write_marker
from hoopline.sources.scratch import resolve_output_folder
from hoopline.sources.tables import read_input
from hoopline.streaming import pages, payroll, scoring
from hoopline.streaming.feeds import replay_as_stream

DEFAULT_BATCHES = 3


def stream_teams(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    season: int = DEFAULT_SEASON,
) -> DataFrame:
    """Incrementally update the team table as standings and playoffs pages arrive."""
    folder = f"{resolve_output_folder(spark, output)}/live_teams"
    fetches = replay_as_stream(
        spark, data_dir, "site_pages", f"{folder}/landing", batches
    )
    return pages.follow_teams(fetches, folder, season).finished()


def stream_season_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    season: int = DEFAULT_SEASON,
) -> DataFrame:
    """Incrementally update each player's season statistics as player pages arrive."""
    folder = f"{resolve_output_folder(spark, output)}/live_season_stats"
    n_cores = spark.sparkContext.defaultParallelism
    fetches = replay_as_stream(
        spark, data_dir, "site_pages", f"{folder}/landing", batches, n_cores
    )
    return pages.follow_season_stats(fetches, folder, season).finished()


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Count successful, throttled and failed fetches per league and day as the crawl runs."""
    folder = f"{resolve_output_folder(spark, output)}/live_fetch_health"
    fetches = replay_as_stream(
        spark, data_dir, "site_pages", f"{folder}/landing", batches
    )
    return pages.follow_fetch_health(fetches, folder).finished()


def stream_team_payroll(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update each team's player count and payroll as roster lines arrive."""
    folder = f"{resolve_output_folder(spark, output)}/live_payrolls"
    roster_lines = replay_as_stream(
        spark, data_dir, "roster_lines", f"{folder}/landing", batches
    )
    return payroll.follow_payrolls(roster_lines, folder).finished()


def stream_model_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update each experiment's daily confusion matrix counts and accuracy as its records arrive."""
    folder = f"{resolve_output_folder(spark, output)}/live_scores"
    holdout_log = replay_as_stream(
        spark, data_dir, "holdout_log", f"{folder}/landing", batches
    )
    return scoring.follow_daily_scores(holdout_log, folder).finished()


def stream_predict_playoff(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score entries with the saved playoff model as they arrive; the first run fits the model."""
    folder = f"{resolve_output_folder(spark, output)}/live_predictions"
    model_path = f"{folder}/model"
    if not path_exists(spark, f"{model_path}/_SAVED"):
        holdout = Holdout.of(read_input(spark, data_dir, "player_stage"), settings)
        holdout.fit(settings).save(model_path)
        write_marker(spark, f"{model_path}/_SAVED")
    entries = replay_as_stream(
        spark, data_dir, "player_stage", f"{folder}/landing", batches
    )
    return scoring.start_prediction_stream(
        entries, PlayoffModel.load(model_path), folder
    ).finished()
