"""NumPy routines that per-site model tasks run on blocks of entries or their partial aggregates.

``values`` and ``bins`` are serialized as binary, which Spark copies much faster than arrays.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoopline.model.settings import MAX_BINS, MAX_DEPTH

# Components with less variance than this are rounding noise and must not be used for splits.
_VARIANCE_EPSILON = 1e-9
# Sentinel feature index for position. Its splits test equality, equivalent to one-hot encoding.
_POSITION_FEATURE = -1


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_column).to_numpy()


def _flatten_and_zero_non_finite(list_column: pa.ChunkedArray) -> np.ndarray:
    matrix = _flatten_to_numpy(list_column).reshape(len(list_column), -1)
    return np.where(np.isfinite(matrix), matrix, 0.0)


def _binary_to_matrix(
    column: pa.ChunkedArray, dtype: np.dtype = np.float64
) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), dtype).reshape(len(column), -1)


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    arrow_type = pa.binary(matrix[0].nbytes)
    data = pa.py_buffer(matrix.tobytes())
    return pa.Array.from_buffers(arrow_type, len(matrix), [None, data]).cast(
        pa.binary()
    )


def _build_site_table(source: pa.Table, **columns) -> pa.Table:
    """Build a table from ``columns``, prepending ``site`` and ``n_blocks`` from ``source``."""
    first_row_indices = np.zeros(len(next(iter(columns.values()))), np.int64)
    return pa.table(
        {name: source[name].take(first_row_indices) for name in ("site", "n_blocks")}
        | columns
    )


def _mean_and_scatter(
    points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted mean and scatter matrix.

    Shifting by the first point ensures that a constant statistic has a scatter of exactly 0.
    """
    shifted = points - points[0]
    mean = weights @ shifted / weights.sum()
    shifted -= mean
    return points[0] + mean, shifted.T * weights @ shifted


def moments(block: pa.Table) -> pa.Table:
    """Compute a block's ``size`` and the ``mean`` and ``scatter`` matrix of its statistics."""
    stats = _flatten_and_zero_non_finite(block["stats"])[
        block["place"].to_numpy().argsort()
    ]
    mean, scatter = _mean_and_scatter(stats, np.ones(len(stats)))
    summary = {
        "size": [len(stats)],
        "mean": [mean.tobytes()],
        "scatter": [scatter.tobytes()],
    }
    return _build_site_table(block, block=block["block"][:1], **summary)


def axes(summaries: pa.Table, n_components: int) -> pa.Table:
    """Fit PCA from a site's ``moments`` and return ``weights`` for the unscaled statistics."""
    summaries = summaries.sort_by("block")
    sizes = summaries["size"].to_numpy()
    _, between_scatter = _mean_and_scatter(_binary_to_matrix(summaries["mean"]), sizes)
    within_scatter = (
        _binary_to_matrix(summaries["scatter"])
        .sum(axis=0)
        .reshape(between_scatter.shape)
    )
    covariances = (within_scatter + between_scatter) / sizes.sum()
    stddev = np.sqrt(np.diag(covariances))
    scale_factors = 1 / np.where(stddev > 0, stddev, np.inf)
    variances, eigenvectors = np.linalg.eigh(
        covariances * np.outer(scale_factors, scale_factors)
    )
    eigenvectors = (eigenvectors * (variances > _VARIANCE_EPSILON)).T[::-1][
        :n_components
    ]
    weights = (
        eigenvectors
        * np.copysign(1, eigenvectors.sum(axis=1, keepdims=True))
        * scale_factors
    )
    return _build_site_table(summaries, weights=[weights.T.tobytes()])


def project(block: pa.Table, site_axes: pa.Table) -> pa.Table:
    """Replace ``base`` and ``stats`` with ``values``: the base features and PCA components."""
    stats = _flatten_and_zero_non_finite(block["stats"]).T
    weights = _binary_to_matrix(site_axes["weights"]).reshape(len(stats), -1)
    # Avoid a matrix product: it could round identical rows differently, letting a tree split them.
    components = sum(map(np.multiply.outer, weights, np.ascontiguousarray(stats)))
    values = np.hstack([_flatten_and_zero_non_finite(block["base"]), components.T])
    return block.drop_columns(["base", "stats"]).append_column(
        "values", _matrix_to_binary(values)
    )


def range_starts(block: pa.Table) -> pa.Table:
    """Return boundary ``values`` that partition each feature into up to ``n_blocks`` ranges."""
    n_ranges = min(block["n_blocks"][0].as_py(), block.num_rows)
    indices = np.arange(1, n_ranges) * block.num_rows // n_ranges
    return _build_site_table(
        block,
        values=[np.sort(_binary_to_matrix(block["values"]), axis=0)[indices].tobytes()],
    )


def value_counts(block: pa.Table, starts: pa.Table) -> pa.Table:
    """Count occurrences of each distinct training value in a block, per ``feature`` and ``range``.

    ``size`` is the block's training row count, and ``below`` is the number in earlier ranges.
    """
    features = _binary_to_matrix(block["values"])[block["is_train"].to_numpy()].T
    starts = (
        np.frombuffer(b"".join(starts["values"].to_pylist()))
        .reshape(-1, len(features))
        .T
    )
    feature_summaries = []
    for column, boundaries in zip(features, starts):
        values, counts = np.unique(column, return_counts=True)
        range_offsets = np.concatenate(
            [[0], values.searchsorted(boundaries), [len(values)]]
        )
        feature_summaries.append(
            (
                values,
                counts,
                np.diff(range_offsets),
                np.append(0, counts.cumsum())[range_offsets[:-1]],
            )
        )
    values, counts, lengths, n_below = map(np.concatenate, zip(*feature_summaries))
    offsets = np.append(0, lengths.cumsum()).astype(np.int32)
    feature_ids, range_ids = np.divmod(np.arange(len(n_below)), starts.shape[1] + 1)
    return _build_site_table(
        block,
        feature=feature_ids,
        range=range_ids,
        below=n_below,
        size=np.full(len(n_below), features.shape[1]),
        values=pa.ListArray.from_arrays(offsets, values),
        counts=pa.ListArray.from_arrays(offsets, counts),
    )


def bin_ends(pieces: pa.Table) -> pa.Table:
    """Merge one range's ``value_counts`` into upper bin edges and ``lowest`` values per feature."""
    features, n_below, sizes = (
        pieces[name].to_numpy() for name in ("feature", "below", "size")
    )
    value_features = features.repeat(pc.list_value_length(pieces["values"]).to_numpy())
    all_values = _flatten_to_numpy(pieces["values"])
    all_counts = _flatten_to_numpy(pieces["counts"])
    upper_edges, lowest_values = [], []
    for feature in range(features.max() + 1):
        value_mask = value_features == feature
        row_mask = features == feature
        values, inverse = np.unique(all_values[value_mask], return_inverse=True)
        counts = np.bincount(inverse, all_counts[value_mask]).astype(np.int64)
        n_full_bins = (
            np.append(n_below[row_mask].sum(), counts).cumsum()
            * MAX_BINS
            // sizes[row_mask].sum()
        )
        upper_edges.append(values[n_full_bins[1:] > n_full_bins[:-1]])
        lowest_values.append(values[: MAX_BINS + 1])
    upper_edges, lowest_values = (
        pa.array(lists, pa.list_(pa.float64()))
        for lists in (upper_edges, lowest_values)
    )
    return _build_site_table(
        pieces,
        feature=np.arange(len(upper_edges)),
        ends=upper_edges,
        lowest=lowest_values,
    )


def assign_bins(block: pa.Table, edges: pa.Table) -> pa.Table:
    """Replace ``values`` with ``bins``, where a value's bin is the number of edges below it."""
    sorted_edges = map(np.sort, edges.sort_by("feature")["edges"].to_numpy())
    bins = np.array(
        [*map(np.searchsorted, sorted_edges, _binary_to_matrix(block["values"]).T)],
        np.uint8,
    )
    return block.drop_columns("values").append_column("bins", _matrix_to_binary(bins.T))


def _assign_nodes(
    positions: np.ndarray, bins: np.ndarray, splits: pa.Table, depth: int
) -> np.ndarray:
    """Return each entry's node at ``depth`` as a heap index. Unsplit nodes route all rows left."""
    features = np.zeros(2**MAX_DEPTH, np.int64)
    thresholds = np.full(2**MAX_DEPTH, MAX_BINS, np.int64)
    split_nodes = splits["node"].to_numpy()
    features[split_nodes], thresholds[split_nodes] = (
        splits["feature"].to_numpy(),
        splits["bin"].to_numpy(),
    )
    row = np.arange(len(bins))
    node = np.ones(len(bins), np.int64)
    for _ in range(depth):
        feature = features[node]
        threshold = thresholds[node]
        node = 2 * node + np.where(
            feature == _POSITION_FEATURE,
            positions != threshold,
            bins[row, feature] > threshold,
        )
    return node


def histogram(block: pa.Table, splits: pa.Table, depth: int) -> pa.Table:
    """Build a sparse histogram of a block's training rows by slot, node and label.

    There is one slot per feature bin, followed by one for each of the ``positions``. ``cells``
    holds the flat indices of the non-zero ``counts``.
    """
    is_train = block["is_train"].to_numpy()
    bins = _binary_to_matrix(block["bins"], np.uint8)[is_train]
    row_positions, labels = (
        block[name].to_numpy()[is_train] for name in ("pos", "label")
    )
    positions, position_indices = np.unique(row_positions, return_inverse=True)
    slots = np.column_stack([bins, position_indices]) + MAX_BINS * np.arange(
        bins.shape[1] + 1
    )
    slot_offset = (
        2 * (_assign_nodes(row_positions, bins, splits, depth) - 2**depth) + labels
    )
    counts = np.bincount((slots * 2 ** (depth + 1) + slot_offset[:, None]).ravel())
    cells = np.flatnonzero(counts)
    sparse_histogram = {"positions": positions, "cells": cells, "counts": counts[cells]}
    serialized = {name: [array.tobytes()] for name, array in sparse_histogram.items()}
    return _build_site_table(block, n_features=[bins.shape[1]], **serialized)


def _impurity(counts: np.ndarray) -> np.ndarray:
    negatives = counts[..., 0]
    positives = counts[..., 1]
    return positives * (negatives / np.maximum(negatives + positives, 1))


def best_splits(histograms: pa.Table, depth: int) -> pa.Table:
    """Find the ``feature`` and ``bin`` with the lowest Gini impurity per node; ties take the first."""
    positions_by_block, cells_by_block, counts_by_block = (
        [
            np.frombuffer(serialized, np.int64)
            for serialized in histograms[name].to_pylist()
        ]
        for name in ("positions", "cells", "counts")
    )
    positions = np.unique(np.concatenate(positions_by_block))
    n_bins = histograms["n_features"][0].as_py() * MAX_BINS
    n_nodes = 2**depth
    totals = np.zeros((n_bins + len(positions), n_nodes, 2), np.int64)
    for block_positions, cells, counts in zip(
        positions_by_block, cells_by_block, counts_by_block
    ):
        slots = np.append(
            np.arange(n_bins), n_bins + positions.searchsorted(block_positions)
        )
        slot, slot_offset = np.divmod(cells, 2 * n_nodes)
        totals.reshape(len(totals), -1)[slots[slot], slot_offset] += counts

    cumulative_counts = totals[:n_bins].reshape(-1, MAX_BINS, n_nodes, 2).cumsum(axis=1)
    left_counts = np.concatenate([totals[n_bins:], *cumulative_counts])
    parent_counts = cumulative_counts[0, -1]
    split_impurity = _impurity(left_counts) + _impurity(parent_counts - left_counts)
    nodes = np.flatnonzero(split_impurity.min(axis=0) < _impurity(parent_counts))
    best = split_impurity.argmin(axis=0)[nodes]
    features = np.append(
        np.full(len(positions), _POSITION_FEATURE), np.arange(n_bins) // MAX_BINS
    )
    bins = np.append(positions, np.arange(n_bins) % MAX_BINS)
    return _build_site_table(
        histograms, node=nodes + n_nodes, feature=features[best], bin=bins[best]
    )


def assign_leaves(block: pa.Table, splits: pa.Table) -> pa.Table:
    """Return each entry's ``site``, ``label``, ``is_train`` and leaf ``node``."""
    node = _assign_nodes(
        block["pos"].to_numpy(),
        _binary_to_matrix(block["bins"], np.uint8),
        splits,
        MAX_DEPTH,
    )
    return block.select(["site", "label", "is_train"]).append_column(
        "node", pa.array(node)
    )
