"""Tests for nearest neighbour search and clustering against brute-force results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import ArrayType

from hoopline.model import jobs
from hoopline.operators import cell_geometry
from hoopline.operators.clustering import k_means
from hoopline.operators.neighbours import nearest_neighbours
from hoopline.schemas import DOUBLE, LONG, schema_of
from hoopline.sources.tables import create_local_df
from tests import plain_model
from tests.comparison import final_plan


def create_points_df(spark, points):
    rows = enumerate(np.asarray(points, dtype=float).tolist())
    return create_local_df(spark, rows, schema_of(id=LONG, point=ArrayType(DOUBLE)))


def brute_force_knn_distances(points: np.ndarray, k: int) -> np.ndarray:
    pairwise_distances = (np.linalg.norm(points - point, axis=1) for point in points)
    return np.array([np.sort(distances)[1 : k + 1] for distances in pairwise_distances])


def validate_neighbour_distances(
    neighbours, points: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Assert correct distances and no self-matches or duplicates; return the distances per point."""
    neighbours = neighbours.toPandas().set_axis(
        ["id", "place", "other", "distance"], axis=1
    )
    neighbours = neighbours.sort_values(["id", "place"])
    query_points, neighbour_points = (
        points[np.searchsorted(ids, neighbours[name])] for name in ("id", "other")
    )
    assert np.allclose(
        neighbours.distance,
        np.linalg.norm(query_points - neighbour_points, axis=1),
        atol=1e-6,
    )
    assert (neighbours.id != neighbours.other).all() and not neighbours.duplicated(
        ["id", "other"]
    ).any()
    return neighbours.distance.to_numpy().reshape(len(points), -1)


@pytest.fixture(scope="module")
def awkward_points() -> np.ndarray:
    """Return Gaussian samples, a grid with ties, an outlier, and a third of all points at the origin."""
    rng = np.random.default_rng(2)
    parts = [rng.normal(size=(1700, 4)), rng.integers(0, 3, (299, 4)), [[1e4, 0, 0, 0]]]
    return np.vstack([*parts, np.zeros((500, 4)), -np.zeros((500, 4))])


@pytest.mark.parametrize("cell_size", [8, 300])
def test_knn_is_exact_without_slack(spark, awkward_points, cell_size):
    neighbours = nearest_neighbours(
        create_points_df(spark, awkward_points), 5, cell_size=cell_size
    )
    distances = validate_neighbour_distances(
        neighbours, awkward_points, np.arange(len(awkward_points))
    )
    assert np.allclose(distances, brute_force_knn_distances(awkward_points, 5))


def test_slack_bounds_knn_approximation_error(spark, awkward_points):
    neighbours = nearest_neighbours(
        create_points_df(spark, awkward_points), 5, slack=2, cell_size=100
    )
    distances = validate_neighbour_distances(
        neighbours, awkward_points, np.arange(len(awkward_points))
    )
    exact_distances = brute_force_knn_distances(awkward_points, 5)
    assert (distances <= 2 * exact_distances + 1e-9).all()
    assert (distances <= exact_distances[:, -1:] + 1e-9).mean() > 0.95


def test_knn_traverses_one_tree_level_per_stage(spark, awkward_points):
    plan = final_plan(
        nearest_neighbours(
            create_points_df(spark, awkward_points[:600]), 1, cell_size=4
        )
    )
    segments_between_udfs = plan.split("MapInArrow")[1:-1]
    assert len(segments_between_udfs) >= 2
    assert all(
        "Exchange hashpartitioning" in segment for segment in segments_between_udfs
    )


def test_replicated_output_batch_size_is_bounded():
    points = [
        point.tobytes() for point in np.random.default_rng(4).normal(size=(8000, 3))
    ]
    columns = {"cell": [0] * len(points), "point": points}
    splits = cell_geometry.choose_splits(
        pa.table(columns | {"n": [len(points)] * len(points)}), 700
    )
    columns |= {"closest": points, "reach": [np.inf] * len(points)}
    batch = pa.record_batch(
        columns | {"cuts": splits["cuts"].to_pylist() * len(points)}
    )
    partial_sizes, full_sizes = (
        [*map(len, cell_geometry.enter_parts([input_batch]))]
        for input_batch in (batch[:5000], batch)
    )
    assert (sum(partial_sizes), sum(full_sizes)) == (16 * 5000, 16 * 8000)
    assert max(full_sizes) == max(partial_sizes)


def test_knn_returns_all_other_points_when_fewer_than_k(spark):
    neighbours = nearest_neighbours(create_points_df(spark, [[0, 0], [3, 4]]), 5)
    assert sorted(neighbours.collect()) == [(0, 1, 1, 5.0), (1, 1, 0, 5.0)]


def test_similar_players_has_high_recall(spark, medium_data):
    dataset = plain_model.prepare_dataset(plain_model.read_entries(medium_data))
    distances = validate_neighbour_distances(
        jobs.similar_players(spark, medium_data), dataset.points, dataset.ids
    )
    assert (
        distances <= brute_force_knn_distances(dataset.points, 5)[:, -1:] + 1e-6
    ).mean() > 0.95


@pytest.mark.parametrize("n_distinct", [1, 3, 5])
def test_k_means_creates_one_cluster_per_distinct_point_up_to_k(spark, n_distinct):
    points = [[0.1, 0.1]] * 200 + [[10.0**-n, 0] for n in range(1, n_distinct)]
    clusters = k_means(create_points_df(spark, points), 5, seed=1).toPandas()
    assert sorted(clusters.group) == [1] * 200 + list(range(2, n_distinct + 1))
    assert np.allclose(clusters.distance, 0)


def test_k_means_separates_rare_outliers_in_large_dataset(spark):
    inliers = np.random.default_rng(0).normal(size=(60_000, 2))
    points = np.vstack([inliers, [[5000, 0], [5002, 0], [-7000, 1]]])
    clusters = (
        k_means(create_points_df(spark, points), 3, seed=1)
        .where("group > 1")
        .drop("point")
    )
    assert sorted(clusters.collect()) == [
        (60_000, 2, 1),
        (60_001, 2, 1),
        (60_002, 3, 0),
    ]


def test_k_means_handles_single_point(spark):
    assert k_means(create_points_df(spark, [[0, 0]]), 5, seed=1).collect() == [
        (0, [0, 0], 1, 0.0)
    ]


def test_archetype_cost_is_close_to_best_of_ten_reference_runs(spark, medium_data):
    points = plain_model.prepare_dataset(plain_model.read_entries(medium_data)).points
    archetypes = (
        jobs.player_archetypes(spark, medium_data).toPandas().sort_values("entry_id")
    )
    cluster_ids = archetypes.archetype.to_numpy() - 1
    centroid_distances = plain_model.distances_to_centroids(points, cluster_ids)
    assert np.allclose(
        archetypes.distance,
        centroid_distances[np.arange(len(points)), cluster_ids],
        atol=1e-6,
    )
    assert (centroid_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    sizes = np.bincount(cluster_ids).tolist()
    assert len(sizes) == 5 and sizes == sorted(sizes, reverse=True)
    best_cost = min(plain_model.k_means_cost(points, 5, seed) for seed in range(10))
    assert (archetypes.distance**2).sum() <= 1.1 * best_cost
