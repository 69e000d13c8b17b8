"""Component count tuning and cross-validation for the playoff model."""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.model.components import explained_variance_ratios
from hoopline.model.features import Positions, select_model_inputs
from hoopline.model.playoff import Holdout, fit_model, training_layout
from hoopline.model.settings import ModelSettings
from hoopline.operators.concurrency import run_concurrently
from hoopline.operators.reshape import union_by_name
from hoopline.schemas import BOOLEAN, DOUBLE, INT, LONG, schema_of
from hoopline.sources.scratch import materialize
from hoopline.sources.tables import create_local_df

_COMPARISON_SCHEMA = schema_of(
    test_share=DOUBLE,
    seed=LONG,
    shuffle=BOOLEAN,
    n_components=INT,
    explained=DOUBLE,
    n_test=LONG,
    accuracy=DOUBLE,
    precision=DOUBLE,
    recall=DOUBLE,
    f1=DOUBLE,
    best=BOOLEAN,
)
_TEAM_BUCKETS = 4096


def compare_component_counts(
    entries: DataFrame, component_counts: Sequence[int], settings: ModelSettings
) -> DataFrame:
    """Return one row of parameters and metrics per component count, all on the same split.

    The most accurate run is flagged as ``best``; ties go to the smaller count.
    """
    holdout = Holdout.of(entries, settings)

    def run_trial(train_df: DataFrame, n_components: int) -> dict:
        trial_settings = replace(settings, n_components=n_components)
        model = fit_model(train_df, holdout.positions, trial_settings)
        _, explained_variance = explained_variance_ratios(model.pca)[-1]
        return (
            asdict(trial_settings)
            | holdout.scores(model).first().asDict()
            | {"explained": explained_variance}
        )

    with holdout.cached_train() as cached_df:
        runs = run_concurrently(
            entries.sparkSession,
            lambda n: run_trial(cached_df, n),
            sorted(set(component_counts)),
        )
    best_run = max(runs, key=lambda run: run["accuracy"])
    runs = [run | {"best": run is best_run} for run in runs]
    rows = [[run[name] for name in _COMPARISON_SCHEMA.names] for run in runs]
    return create_local_df(entries.sparkSession, rows, _COMPARISON_SCHEMA)


def assign_team_folds(entries: DataFrame, n_folds: int, seed: int) -> Column:
    """Return an expression for each team's 1-based fold, with roughly equal team counts per fold.

    Teams are hashed into a fixed number of buckets, and each fold covers a range of buckets.
    """
    bucket = F.pmod(F.xxhash64("site", "team", F.lit(seed)), F.lit(_TEAM_BUCKETS))
    bucket_sizes = dict(
        entries.select("site", "team").distinct().groupBy(bucket).count().collect()
    )
    cumulative_sizes = list(
        accumulate(bucket_sizes.get(bucket_id, 0) for bucket_id in range(_TEAM_BUCKETS))
    )
    boundaries = [
        bisect_left(cumulative_sizes, cumulative_sizes[-1] * n / n_folds)
        for n in range(1, n_folds)
    ]
    return sum(((bucket > boundary).cast("int") for boundary in boundaries), F.lit(1))


def cross_validate(
    entries: DataFrame, n_folds: int, settings: ModelSettings
) -> DataFrame:
    """Run k-fold cross-validation grouped by team and count correct predictions per team.

    Teammates share a label, so splitting by entry would leak labels and inflate accuracy.
    """
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    positions = Positions.of(entries)
    fold_col = assign_team_folds(entries, n_folds, settings.seed).alias("fold")
    inputs_df = select_model_inputs(entries, "site", "team", fold_col)

    def evaluate_fold(df: DataFrame, fold: int) -> DataFrame:
        train_df = df.filter(F.col("fold") != fold)
        test_df = df.filter(F.col("fold") == fold)
        if train_df.isEmpty():
            predictions_df = test_df.withColumn("prediction", F.lit(0))
        else:
            predictions_df = fit_model(train_df, positions, settings).predict(
                test_df.select(*inputs_df.columns)
            )
        return materialize(
            predictions_df.groupBy("site", "team", "fold").agg(
                F.count("*").alias("n_entries"),
                F.count_if(F.col("label") == 1).alias("n_positive"),
                F.count_if(F.col("label") == F.col("prediction")).alias("n_correct"),
            )
        )

    with training_layout(inputs_df, positions, entries.count()) as cached_df:
        folds = range(1, n_folds + 1)
        results = run_concurrently(
            entries.sparkSession, lambda n: evaluate_fold(cached_df, n), folds
        )
    return union_by_name(*results)
