"""Log playoff model runs to the experiment tables used for evaluation."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.model.playoff import Holdout
from hoopline.model.settings import ModelSettings
from hoopline.operators.reshape import conform_schema, union_by_name
from hoopline.schemas import EXPERIMENT_RUNS_SCHEMA, HOLDOUT_LOG_SCHEMA, TIMESTAMP
from hoopline.sources.files import path_exists, make_folder
from hoopline.sources.tables import input_path, create_local_df, read_input, write_table


def _next_id(df: DataFrame, column: str) -> int:
    return (df.agg(F.max(column)).first()[0] or 0) + 1


def read_experiment_table(
    spark: SparkSession, data_dirs: Sequence[str], table: str
) -> DataFrame:
    """Read and union ``table`` from each directory in which it exists."""
    existing_dirs = [
        path
        for path in dict.fromkeys(data_dirs)
        if path_exists(spark, input_path(path, table))
    ]
    return union_by_name(*[read_input(spark, path, table) for path in existing_dirs])


def record_run(
    staged_players: DataFrame,
    settings: ModelSettings,
    output_dir: str,
    run_name: str | None = None,
    earlier: Sequence[str] = (),
) -> None:
    """Fit the model and add the run to ``experiment_runs`` and ``holdout_log`` in ``output_dir``.

    Both tables are partitioned by run. The run is registered last, so the next run overwrites any
    partial output. Ids continue from the maximum in ``output_dir`` and the ``earlier`` directories.
    """
    spark = staged_players.sparkSession
    started_at = datetime.now(timezone.utc).replace(tzinfo=None)
    for table in ("experiment_runs", "holdout_log"):
        make_folder(spark, input_path(output_dir, table))
    run_id = _next_id(
        read_experiment_table(spark, [*earlier, output_dir], "experiment_runs"),
        "run_id",
    )
    first_log_id = _next_id(
        read_experiment_table(spark, [*earlier, output_dir], "holdout_log"), "log_id"
    )

    def write_run_partition(df: DataFrame, table: str) -> None:
        write_table(
            df.drop("run_id"), f"{input_path(output_dir, table)}/run_id={run_id}"
        )

    holdout = Holdout.of(staged_players, settings, "site", F.col("link").alias("id"))
    metadata_columns = {
        "log_id": F.monotonically_increasing_id() + first_log_id,
        "run_id": F.lit(run_id),
        "scored_at": F.lit(started_at.isoformat()).cast(TIMESTAMP),
    }
    predictions = (
        holdout.fit(settings).predict(holdout.test).withColumns(metadata_columns)
    )
    write_run_partition(conform_schema(predictions, HOLDOUT_LOG_SCHEMA), "holdout_log")

    seed = settings.seed if settings.shuffle else None
    parameters = (settings.test_share, seed, settings.shuffle, settings.n_components)
    run_row = (run_id, run_name or f"run-{run_id}", started_at, *parameters)
    write_run_partition(
        create_local_df(spark, [run_row], EXPERIMENT_RUNS_SCHEMA), "experiment_runs"
    )
