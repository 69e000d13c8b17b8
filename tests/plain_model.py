"""Brute-force reference implementation of the playoff model; shares no code with the library."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd

BASE_FEATURES = [
    "is_eastern",
    "height",
    "weight",
    "birth",
    "age",
    "exp",
    "in_season",
    "guaranteed",
]


@dataclass
class PreparedDataset:
    ids: np.ndarray
    is_train: np.ndarray
    labels: np.ndarray
    stats: pd.DataFrame
    ratios: np.ndarray
    points: np.ndarray
    features: pd.DataFrame


def read_entries(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/player_stage.parquet").sort_values("entry_id")


def _fill_non_finite(df: pd.DataFrame) -> pd.DataFrame:
    return df.astype(float).replace([np.inf, -np.inf], np.nan).fillna(0)


def _get_train_mask(ids: np.ndarray) -> np.ndarray:
    hashes = [hashlib.md5(f"42:{entry_id}".encode()).hexdigest() for entry_id in ids]
    return np.argsort(np.argsort(hashes)) >= (len(ids) + 4) // 5


def prepare_dataset(
    entries: pd.DataFrame, n_components: int = 10, is_train=None
) -> PreparedDataset:
    entries = entries.reset_index(drop=True)
    ids = entries.entry_id.to_numpy()
    is_train = _get_train_mask(ids) if is_train is None else is_train
    stats = _fill_non_finite(entries.iloc[:, -32:])
    scaled = _fill_non_finite(stats / stats[is_train].std()).to_numpy()
    _, singular_values, axes = np.linalg.svd(
        scaled[is_train] - scaled[is_train].mean(axis=0), False
    )
    projected = scaled @ axes[:n_components].T
    components = pd.DataFrame(projected).rename(columns=lambda i: f"pca{i + 1}")
    indicators = pd.get_dummies(entries.pos.fillna("0"), prefix="is", dtype=float)
    features = pd.concat(
        [_fill_non_finite(entries[BASE_FEATURES]), indicators, components], axis=1
    )
    variance_ratios = (singular_values**2 / (singular_values**2).sum())[:n_components]
    return PreparedDataset(
        ids,
        is_train,
        (entries.playoff == 1).to_numpy(),
        stats,
        variance_ratios,
        projected,
        features,
    )


def weighted_gini_impurity(n_rows, n_positive):
    """Return the Gini impurity weighted by the row count."""
    return 2 * n_positive * (n_rows - n_positive) / n_rows


def predict_with_decision_tree(dataset: PreparedDataset) -> np.ndarray:
    """Fit a tree (max depth 5, 31 quantile thresholds per feature) and predict every entry."""
    values = dataset.features.to_numpy()
    labels = dataset.labels
    quantiles = np.quantile(values[dataset.is_train], np.arange(1, 32) / 32, axis=0)
    splits = [
        column <= edge
        for column, edges in zip(values.T, quantiles.T)
        for edge in set(edges)
    ]
    predictions = np.zeros(len(labels), dtype=bool)

    def impurity(mask):
        return (
            weighted_gini_impurity(mask.sum(), labels[mask].sum())
            if mask.any()
            else np.inf
        )

    def grow_tree(mask, depth):
        train_mask = mask & dataset.is_train
        predictions[mask] = labels[train_mask].mean() > 0.5
        if depth < 5 and impurity(train_mask) > 0:
            left = min(
                splits,
                key=lambda split: impurity(train_mask & split)
                + impurity(train_mask & ~split),
            )
            if impurity(train_mask & left) + impurity(train_mask & ~left) < impurity(
                train_mask
            ):
                grow_tree(mask & left, depth + 1)
                grow_tree(mask & ~left, depth + 1)

    grow_tree(np.ones(len(labels), dtype=bool), 0)
    return predictions


def evaluate_test_predictions(dataset: PreparedDataset) -> np.ndarray:
    return (predict_with_decision_tree(dataset) == dataset.labels)[~dataset.is_train]


def distances_to_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return np.linalg.norm(points[:, None] - centroids, axis=2)


def k_means_cost(points: np.ndarray, k: int, seed: int) -> float:
    labels = np.random.default_rng(seed).integers(k, size=len(points))
    for _ in range(100):
        labels = distances_to_centroids(points, labels).argmin(axis=1)
    return (distances_to_centroids(points, labels).min(axis=1) ** 2).sum()
