"""Test train/test splits, feature scaling, PCA and quantile bin edges."""

import math

import numpy as np
import pytest

from hoopline.model import features, jobs, split
from hoopline.model.settings import ModelSettings
from hoopline.sources.tables import read_input
from tests import plain_model
from tests.comparison import assert_matches_sql, assert_rows

NO_SHUFFLE_SETTINGS = ModelSettings(shuffle=False)


def make_entries(**columns) -> list[dict]:
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    return [
        {"entry_id": n, "site": "s", "team": "AAA"} | row for n, row in enumerate(rows)
    ]


@pytest.mark.parametrize(
    ("share", "n", "size"), [(0.2, 11, 3), (0.2, 15, 3), (0.07, 100, 7)]
)
def test_held_out_size(share, n, size):
    assert ModelSettings(test_share=share).held_out_size(n) == size


@pytest.mark.parametrize(
    "wrong", [{"test_share": 0}, {"test_share": 1}, {"n_components": 33}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        ModelSettings(**wrong)


def test_finds_split_threshold_over_multiple_passes(spark, inputs, monkeypatch):
    monkeypatch.setattr(split, "_MAX_ROWS_TO_SORT", 1)
    data_dir = inputs(player_stage=make_entries(entry_id=range(-20_000, 20_001)))
    assert_matches_sql(
        jobs.split_train_test(spark, data_dir), "split_train_test", data_dir
    )


@pytest.mark.parametrize("names", [list("abbBéb") + [None], ["z"] + [None] * 9, ["a"]])
def test_unshuffled_split_holds_out_last_rows_by_name(
    spark, inputs, many_partitions, names
):
    data_dir = inputs(player_stage=make_entries(name=names))
    by_name = jobs.split_by_name(spark, data_dir)
    assert_matches_sql(by_name, "split_by_name", data_dir)
    assert_rows(
        jobs.split_train_test(spark, data_dir, NO_SHUFFLE_SETTINGS),
        by_name.select("entry_id", "split"),
    )


def test_inline_and_join_one_hot_encoding_match_reference_sql(spark, inputs):
    data_dir = inputs(
        player_stage=make_entries(pos=["PG", "pg", "C ", "C", None, "0", "", "SG-SF"])
    )
    stage = read_input(spark, data_dir, "player_stage")
    assert_matches_sql(features.one_hot_positions(stage), "one_hot_positions", data_dir)
    assert_matches_sql(
        features.one_hot_positions(stage, inline_up_to=2), "one_hot_positions", data_dir
    )


def test_scaling_divides_by_training_stddev_without_centering(spark, inputs):
    rows = make_entries(
        g_season=[2, 4, 6, 100], mp_season=[0.1] * 4, pts_career=[math.nan] * 3 + [5.0]
    )
    scaled = jobs.scale_stats(spark, inputs(player_stage=rows), NO_SHUFFLE_SETTINGS)
    expected = [(games, 0.0, 0.0) for games in (1.0, 2.0, 3.0, 50.0)]
    assert_rows(scaled.select("g_season", "mp_season", "pts_career"), expected)


def test_single_training_row_has_no_variance(spark, inputs):
    data_dir = inputs(player_stage=make_entries(g_season=[2, 4]))
    assert_rows(
        jobs.project_components(spark, data_dir).select("pca1"), [(0.0,), (0.0,)]
    )
    assert_rows(
        jobs.explained_variance(spark, data_dir),
        [(n, None, None) for n in range(1, 11)],
    )


def test_correlation_is_null_for_constant_stats_but_defined_for_small_values(
    spark, inputs
):
    rows = make_entries(
        g_season=[1, 2, 3], mp_season=[3e-9, 2e-9, 1e-9], pts_season=[0.1] * 3
    )
    correlations = jobs.stat_correlations(spark, inputs(player_stage=rows))
    assert_rows(correlations.dropna(), [("g_season", "mp_season", -1.0)])
    assert correlations.count() == 496


@pytest.fixture(scope="module")
def league(medium_data):
    return plain_model.prepare_dataset(plain_model.read_entries(medium_data))


def test_pca_projection_matches_reference_svd(spark, medium_data, league):
    projected = (
        jobs.project_components(spark, medium_data).toPandas().sort_values("entry_id")
    )
    values = projected.filter(like="pca").to_numpy()
    signs = np.sign((values * league.points).sum(axis=0))
    assert np.allclose(values * signs, league.points, atol=1e-8)
    assert ((projected.split == "train") == league.is_train).all()


def test_explained_variance(spark, medium_data, league):
    expected = zip(
        range(1, 11), league.ratios.tolist(), league.ratios.cumsum().tolist()
    )
    assert_rows(jobs.explained_variance(spark, medium_data), expected)


def test_bin_edges_are_observed_values_within_rank_tolerance(
    spark, medium_data, league
):
    edges = jobs.stat_bin_edges(spark, medium_data).collect()
    assert len(edges) == 32 * 31
    n = len(league.ids)
    for stat, edge, value in edges:
        min_rank = (league.stats[stat] < value).sum() + 1
        max_rank = (league.stats[stat] <= value).sum()
        assert min_rank <= max_rank
        assert min_rank - 0.001 * n - 1 <= n * edge / 32 <= max_rank + 0.001 * n + 1
