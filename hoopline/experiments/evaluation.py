"""Evaluation metrics per run. A record is valid if its label and prediction are each 0 or 1."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopline.functions.scores import (
    OUTCOMES,
    is_class,
    outcome_counts,
    outcome_total,
    scores,
)
from hoopline.operators.joins import broadcast_if_small, skew_safe_join
from hoopline.operators.ordered import running_totals


def deduplicate_records(holdout_log: DataFrame, *columns: str) -> DataFrame:
    """Select ``run_id`` and the given columns, dropping duplicate deliveries of each record."""
    return holdout_log.select("log_id", "run_id", *columns).distinct().drop("log_id")


def _outcomes_per_run(holdout_log: DataFrame) -> DataFrame:
    return (
        deduplicate_records(holdout_log, "label", "prediction")
        .groupBy("run_id")
        .agg(*outcome_counts())
    )


def confusion_matrix(holdout_log: DataFrame) -> DataFrame:
    """Return all four confusion matrix cells for each run, including zero counts."""
    cells = [
        F.expr(f"struct({label} AS label, {prediction} AS prediction, {name} AS n)")
        for name, (label, prediction) in OUTCOMES.items()
    ]
    return _outcomes_per_run(holdout_log).select("run_id", F.inline(F.array(*cells)))


def run_scores(holdout_log: DataFrame) -> DataFrame:
    """Compute the valid record count ``n`` and the five classification metrics for each run."""
    return (
        _outcomes_per_run(holdout_log)
        .withColumns({"n": outcome_total(), **scores()})
        .drop(*OUTCOMES)
    )


def leaderboard(runs: DataFrame, holdout_log: DataFrame) -> DataFrame:
    """Rank runs by accuracy and compute their gain over the earliest run with a non-null accuracy.

    The unpartitioned windows process only one row per run, regardless of the size of the log.
    """
    accuracy = F.col("accuracy")
    start_order = F.when(accuracy.isNotNull(), F.struct("started_at", "run_id"))
    baseline = F.min_by(accuracy, start_order).over(Window.partitionBy())
    rank = F.rank().over(Window.orderBy(accuracy.desc_nulls_last()))
    return runs.join(run_scores(holdout_log), "run_id", "left").select(
        "run_id",
        "run_name",
        "test_share",
        "shuffle",
        "n_components",
        F.coalesce("n", F.lit(0)).alias("n"),
        "accuracy",
        "f1",
        F.when(accuracy.isNotNull(), rank).alias("place"),
        (accuracy - baseline).alias("gain"),
    )


def threshold_curve(holdout_log: DataFrame) -> DataFrame:
    """Compute precision, recall and false positive rate per threshold, and exact AUC per run."""
    valid_records = holdout_log.filter(
        is_class("label") & F.col("probability").between(0, 1)
    )
    positives, negatives, tp, fp = map(F.col, ("positives", "negatives", "tp", "fp"))
    threshold_counts = (
        deduplicate_records(valid_records, "label", "probability")
        .groupBy("run_id", F.col("probability").alias("threshold"))
        .agg(
            F.count_if(F.col("label") == 1).alias("positives"),
            F.count_if(F.col("label") == 0).alias("negatives"),
        )
    )
    curve = running_totals(
        threshold_counts,
        {"tp": positives, "fp": negatives},
        [F.desc("threshold")],
        ["run_id"],
    )
    # A pair is concordant if the positive scores higher than the negative. Ties count as half.
    concordant_pairs = F.sum(negatives * (tp - positives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    auc_by_run = curve.groupBy("run_id").agg(
        F.try_divide(concordant_pairs, total_pairs).alias("auc")
    )
    return skew_safe_join(curve, broadcast_if_small(auc_by_run), ["run_id"]).select(
        "run_id",
        "threshold",
        "tp",
        "fp",
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, "tp_overall").alias("recall"),
        F.try_divide(fp, "fp_overall").alias("false_positive_rate"),
        "auc",
    )
