"""Streaming model inference and experiment metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.scores import outcome_counts, outcome_total, scores
from hoopline.model.features import select_model_inputs
from hoopline.model.playoff import PlayoffModel
from hoopline.sources.tables import read_table
from hoopline.streaming.feeds import LiveTable, start, upsert_updates


def follow_daily_scores(
    log: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Upsert each run's daily confusion matrix counts and accuracy, deduplicating by ``log_id``."""
    daily_scores = (
        log.select(
            "log_id",
            "run_id",
            F.to_date("scored_at").alias("day"),
            "label",
            "prediction",
        )
        .dropDuplicates(["log_id"])
        .groupBy("run_id", "day")
        .agg(F.count("*").alias("n"), *outcome_counts())
        .withColumns(
            {
                "n_skipped": F.col("n") - outcome_total(),
                "accuracy": scores()["accuracy"],
            }
        )
        .drop("n")
    )
    return upsert_updates(daily_scores, ["run_id", "day"], folder, every)


def start_prediction_stream(
    entries: DataFrame, model: PlayoffModel, folder: str, every: str | None = None
) -> LiveTable:
    """Start a stateless query that appends each entry's prediction to Parquet exactly once."""
    path = f"{folder}/table"
    predictions = model.predict(select_model_inputs(entries)).select(
        "entry_id", "prediction", "probability"
    )
    query = start(
        predictions.writeStream.format("parquet").option("path", path), folder, every
    )
    return LiveTable(
        query, lambda: read_table(entries.sparkSession, path, predictions.schema)
    )
