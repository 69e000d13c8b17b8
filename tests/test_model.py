"""Tests for the playoff model against a reference model and synthetic data with known labels."""

import json
import math
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopline.model import jobs, per_site
from hoopline.model.settings import DEFAULT_SETTINGS, ModelSettings
from hoopline.schemas import WIDE_STATS
from hoopline.sources import scratch
from hoopline.sources.tables import read_input, write_table
from tests import plain_model
from tests.comparison import assert_rows

ACCURACY_TOLERANCE = 0.04


def make_synthetic_entries(n: int, site: str = "s", first_id: int = 0) -> list[dict]:
    """Generate entries with null and non-finite values, where only position "C" is positive."""
    rng = random.Random(first_id)
    rows = []
    for entry_id in range(first_id, first_id + n):
        pos = rng.choice(["C", "C", "c", "PG", None])
        row = {stat: rng.choice([None, *range(9)]) for stat in WIDE_STATS}
        row |= {
            "height": rng.choice([6.7, math.nan]),
            "pts_season": rng.choice([1.5, math.inf]),
        }
        label = 1 if pos == "C" else rng.choice([0, None])
        keys = {"entry_id": entry_id, "site": site, "team": f"T{entry_id % 250}"}
        rows.append(row | keys | {"pos": pos, "playoff": label})
    return rows


@pytest.fixture(scope="module")
def entries(medium_data):
    return plain_model.read_entries(medium_data)


@pytest.fixture(scope="module")
def league(entries):
    return plain_model.prepare_dataset(entries)


def test_scores_are_written_and_close_to_reference_model(
    spark, medium_data, league, output
):
    scores = jobs.playoff_model(spark, medium_data, output).first()
    test_labels = league.labels[~league.is_train]
    assert scores[:3] == (league.is_train.sum(), len(test_labels), test_labels.sum())
    assert (
        scores.tp + scores.fn == scores.n_positive and sum(scores[3:7]) == scores.n_test
    )
    expected = plain_model.evaluate_test_predictions(league).mean()
    assert scores.accuracy == pytest.approx(expected, abs=ACCURACY_TOLERANCE)
    (scores_file,) = Path(output, "scores").glob("*.json")
    assert json.loads(scores_file.read_text()) == scores.asDict()
    for report in ("explained_variance", "top_features"):
        assert spark.read.json(f"{output}/{report}").count() == 10


def test_model_learns_synthetic_label_rule(spark, inputs):
    data_dir = inputs(player_stage=make_synthetic_entries(200))
    assert jobs.playoff_model(spark, data_dir).first().accuracy == 1.0
    first, second, *_ = jobs.feature_importance(spark, data_dir).collect()
    assert (first, second) == ((1, "is_C", 1.0), (2, "age", 0.0))


def test_high_cardinality_positions_are_fully_one_hot_encoded(spark, inputs):
    negatives = [
        {"entry_id": n, "name": "b", "pos": f"P{n}", "playoff": 0}
        for n in range(10_000)
    ]
    positives = [
        {"entry_id": -n, "name": "a", "pos": "Z", "playoff": 1} for n in range(1, 21)
    ]
    settings = ModelSettings(test_share=0.95, shuffle=False)
    ranked = jobs.feature_importance(
        spark, inputs(player_stage=negatives + positives), settings
    ).collect()
    assert ranked[0] == (1, "is_Z", 1.0)
    assert [row.feature for row in ranked[-3:]] == ["is_P0", "is_P1", "is_P10"]


def test_single_entry_is_predicted_without_training_data(spark, inputs):
    scores = jobs.playoff_model(
        spark, inputs(player_stage=[{"entry_id": 1, "playoff": 1}])
    ).first()
    assert scores[:8] == (0, 1, 1, 0, 0, 1, 0, 0.0)


def test_tree_is_independent_of_row_order_and_test_set(spark, inputs):
    rng = random.Random(0)
    rows = [
        row | {"guaranteed": rng.randrange(10**6), "playoff": rng.randrange(2)}
        for row in make_synthetic_entries(15_000)
    ]
    settings = ModelSettings(shuffle=False)
    modified_test_rows = [
        row | {"playoff": 1, "g_season": 999} for row in rows[12_000:]
    ]
    baseline_tree = jobs.train_tree(spark, inputs(player_stage=rows), settings)
    reordered_dir = inputs(player_stage=modified_test_rows + rows[11_999::-1])
    assert_rows(jobs.train_tree(spark, reordered_dir, settings), baseline_tree)


def test_cross_validation_matches_reference_model_on_same_folds(
    spark, medium_data, entries
):
    teams = (
        jobs.cross_validate_by_team(spark, medium_data)
        .toPandas()
        .set_index(["site", "team"])
    )
    assert (
        teams.n_entries.to_dict() == entries.groupby(["site", "team"]).size().to_dict()
    )
    assert teams.n_positive.sum() == (entries.playoff == 1).sum()
    assert teams.fold.value_counts(normalize=True).between(0.18, 0.22).all()
    folds = entries.join(teams.fold, on=["site", "team"]).fold.to_numpy()
    datasets = [
        plain_model.prepare_dataset(entries, is_train=folds != fold)
        for fold in range(1, 6)
    ]
    expected = np.concatenate(
        [plain_model.evaluate_test_predictions(dataset) for dataset in datasets]
    ).mean()
    assert teams.n_correct.sum() / len(entries) == pytest.approx(
        expected, abs=ACCURACY_TOLERANCE
    )


def test_per_site_models_match_reference_model(spark, medium_data, entries):
    sites = jobs.playoff_model_per_site(spark, medium_data).toPandas().set_index("site")
    assert (
        sites.n_train + sites.n_test
    ).to_dict() == entries.site.value_counts().to_dict()
    assert (sites.n_correct.isna() == (sites.n_train <= 10)).all()
    fitted = sites.dropna()
    datasets = [
        plain_model.prepare_dataset(entries[entries.site == site])
        for site in fitted.index
    ]
    assert fitted.n_positive.tolist() == [
        dataset.labels[~dataset.is_train].sum() for dataset in datasets
    ]
    expected = np.concatenate(
        [plain_model.evaluate_test_predictions(dataset) for dataset in datasets]
    ).mean()
    pooled_accuracy = fitted.n_correct.sum() / fitted.n_test.sum()
    assert pooled_accuracy == pytest.approx(expected, abs=ACCURACY_TOLERANCE)


@pytest.mark.parametrize("shuffle", [True, False])
def test_sites_of_varying_size_are_evaluated_independently(
    spark, inputs, many_partitions, shuffle
):
    rows = make_synthetic_entries(300, "large/../site") + make_synthetic_entries(
        13, "tiny", 300
    )
    rows += [row | {"playoff": 1} for row in make_synthetic_entries(14, "winners", 400)]
    rows += make_synthetic_entries(1, "alone", 500)
    stage_df = read_input(spark, inputs(player_stage=rows), "player_stage")
    scores = per_site.evaluate_per_site(stage_df, ModelSettings(shuffle=shuffle))
    expected = [("large/../site", 240, 1.0), ("tiny", 10, None), ("winners", 11, 1.0)]
    assert_rows(
        scores.select("site", "n_train", "accuracy"), [*expected, ("alone", 0, None)]
    )


def test_hot_site_split_across_tasks_matches_reference_model(
    spark, medium_data, many_partitions
):
    stage_df = read_input(spark, medium_data, "player_stage")
    duplicated_df = stage_df.withColumn("site", F.explode(F.lit(["hot", "twin"])))
    hot_scores, duplicate_scores = per_site.evaluate_per_site(
        duplicated_df, DEFAULT_SETTINGS
    ).collect()
    expected = plain_model.evaluate_test_predictions(
        plain_model.prepare_dataset(plain_model.read_entries(medium_data))
    )
    assert hot_scores[1:] == duplicate_scores[1:]
    assert hot_scores.accuracy == pytest.approx(expected.mean(), abs=ACCURACY_TOLERANCE)


def test_per_site_scores_are_independent_of_block_size(spark, inputs):
    rng = random.Random(3)
    rows = make_synthetic_entries(900, "large") + make_synthetic_entries(
        45, "small", 900
    )
    rows = [row | {"playoff": 1} if rng.random() < 0.3 else row for row in rows]
    stage_df = read_input(spark, inputs(player_stage=rows), "player_stage")
    small_block_scores = per_site.evaluate_per_site(
        stage_df, DEFAULT_SETTINGS, block_size=20
    )
    assert_rows(
        small_block_scores, per_site.evaluate_per_site(stage_df, DEFAULT_SETTINGS)
    )


def test_per_site_models_do_not_materialize_exploded_features(
    spark, inputs, monkeypatch
):
    written_tables = []

    def spy_write_table(df, path):
        written_tables.append(write_table(df, path))
        return written_tables[-1]

    monkeypatch.setattr(scratch, "write_table", spy_write_table)
    jobs.playoff_model_per_site(spark, inputs(player_stage=make_synthetic_entries(300)))
    assert max(table.count() for table in written_tables) == 300
