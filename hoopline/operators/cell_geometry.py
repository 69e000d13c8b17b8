"""NumPy routines that nearest-neighbour search tasks run on a record batch or a single cell.

Points are serialized as binary doubles, which Spark copies and compares much faster than arrays.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowRows = pa.Table | pa.RecordBatch

# Each partitioning level bisects a cell up to this depth. Splits are stored in binary heap order.
_SPLIT_DEPTH = 7
_N_SPLITS = 2**_SPLIT_DEPTH - 1
_SPLIT_DTYPE = np.dtype([("axis", np.int16), ("value", np.float64)])
_NO_SPLITS = np.array([(0, np.inf)] * _N_SPLITS, dtype=_SPLIT_DTYPE)

# Leave headroom below the size limit, since child cell sizes are estimated from a sample.
_TARGET_FILL_FACTOR = 0.75

# A row may be replicated to every child cell, so rows are routed and emitted in batches.
_ROWS_PER_BATCH = 1024
_REPLICAS_PER_BATCH = 2**16
_SCORES_PER_BATCH = 2**17


def _binary_to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype = np.float64
) -> np.ndarray:
    return np.frombuffer(b"".join(np.asarray(column)), dtype).reshape(len(column), -1)


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    arrow_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(matrix.tobytes())
    return pa.Array.from_buffers(arrow_type, len(matrix), [None, data]).cast(
        pa.binary()
    )


def _matrix_to_lists(matrix: np.ndarray, mask: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, matrix[mask])


def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize each ``point`` to bytes. Adding 0.0 converts -0.0 to 0.0."""
    points = batch["point"].flatten().to_numpy().reshape(batch.num_rows, -1) + 0.0
    return pa.record_batch({"id": batch["id"], "point": _matrix_to_binary(points)})


def choose_splits(sample: pa.Table, cell_size: int) -> pa.Table:
    """Choose k-d tree splits from a sample of a cell with ``n`` distinct points.

    Each node is split at the median of its highest-variance axis.
    """
    max_leaf_size = max(
        1, _TARGET_FILL_FACTOR * cell_size * sample.num_rows / sample["n"][0].as_py()
    )
    splits = _NO_SPLITS.copy()
    points_by_node = {0: _binary_to_matrix(sample["point"])}
    for node in range(_N_SPLITS):
        points = points_by_node.pop(node, ())
        if len(points) > max_leaf_size:
            axis = np.where(np.ptp(points, axis=0) > 0, points.var(axis=0), -1).argmax()
            values = points[:, axis]
            splits[node] = axis, min(
                np.median(values), values[values < values.max()].max()
            )
            is_above = values > splits[node]["value"]
            points_by_node |= {
                2 * node + 1: points[~is_above],
                2 * node + 2: points[is_above],
            }
    return pa.table({"cell": sample["cell"][:1], "cuts": [splits.tobytes()]})


def enter_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Route each row to its child cell and replicate it to all others within its ``reach``.

    ``closest`` is the nearest location in the child cell, so it equals ``point`` only in the cell
    that contains the point.
    """
    for batch in batches:
        buffer = []
        for start, end in pairwise(
            [*range(0, batch.num_rows, _ROWS_PER_BATCH), batch.num_rows]
        ):
            buffer.append(_route_to_child_cells(batch[start:end]))
            if end == batch.num_rows or sum(map(len, buffer)) >= _REPLICAS_PER_BATCH:
                yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
                buffer = []


def _route_to_child_cells(batch: pa.RecordBatch) -> pa.RecordBatch:
    points = _binary_to_matrix(batch["point"])
    closest = _binary_to_matrix(batch["closest"])
    splits = _binary_to_matrix(
        batch["cuts"].fill_null(_NO_SPLITS.tobytes()), _SPLIT_DTYPE
    )
    search_radius = batch["reach"].to_numpy()
    row = np.arange(batch.num_rows)
    node = np.zeros(batch.num_rows, dtype=np.int64)
    for _ in range(_SPLIT_DEPTH):
        axis = splits["axis"][row, node]
        threshold = splits["value"][row, node]
        is_above = points[row, axis] > threshold
        sibling_closest = closest.copy()
        sibling_closest[np.arange(len(row)), axis] = np.where(
            is_above, threshold, np.nextafter(threshold, np.inf)
        )
        crosses_split = (
            np.linalg.norm(sibling_closest - points[row], axis=1) < search_radius[row]
        )
        node = np.concatenate(
            [2 * node + 1 + is_above, (2 * node + 2 - is_above)[crosses_split]]
        )
        row = np.concatenate([row, row[crosses_split]])
        closest = np.concatenate([closest, sibling_closest[crosses_split]])
    routed = batch.drop_columns("cuts").take(row)
    cell = routed["cell"].to_numpy() * (2 * _N_SPLITS + 1) + node
    columns = dict(zip(routed.column_names, routed.columns))
    return pa.record_batch(
        columns | {"cell": cell, "closest": _matrix_to_binary(closest)}
    )


def search_nearest(queries: ArrowRows, members: pa.Table, k: int) -> pa.Table:
    """Find each query's ``k`` nearest member ids, limited to its ``radius`` if provided."""
    ids = pc.list_flatten(members["ids"]).to_numpy()
    points = _binary_to_matrix(members["point"]).repeat(
        pc.list_value_length(members["ids"]), axis=0
    )
    query_points = _binary_to_matrix(queries["point"])
    centre = points.mean(axis=0)
    k = min(k, len(ids))
    has_radius = "radius" in queries.column_names
    radius = (
        queries["radius"].to_numpy()
        if has_radius
        else np.full(len(query_points), np.inf)
    )

    # One matrix product gives |q - p|^2 - |q|^2. |q|^2 is constant per query, so ranking is unchanged.
    left = np.column_stack([query_points - centre, np.ones(len(query_points))])
    right = np.vstack([-2 * (points - centre).T, ((points - centre) ** 2).sum(axis=1)])
    max_score = radius**2 - ((query_points - centre) ** 2).sum(axis=1)
    matched_rows, nearest = [], []
    n_batches = len(query_points) * len(points) // _SCORES_PER_BATCH + 1
    for rows in np.array_split(np.arange(len(query_points)), n_batches):
        scores = left[rows] @ right
        has_match = scores.min(axis=1) <= max_score[rows]
        matched_rows.append(rows[has_match])
        nearest.append(scores[has_match].argpartition(k - 1, axis=1)[:, :k].copy())
    matched_rows = np.concatenate(matched_rows)
    nearest = np.concatenate(nearest)

    distances = np.linalg.norm(
        points[nearest] - query_points[matched_rows, None], axis=2
    )
    within_radius = distances <= radius[matched_rows, None]
    return pa.table(
        {
            "spot": queries["spot"].take(matched_rows),
            "point": queries["point"].take(matched_rows),
            "distance": _matrix_to_lists(distances, within_radius),
            "neighbour_id": _matrix_to_lists(ids[nearest], within_radius),
        }
    )


def search_cells(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Find each query's ``k`` nearest neighbours in each cell it was routed to.

    Input must be sorted by cell, with members before queries. Only members are held in memory.
    """
    current_cell, members = None, []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        is_query = np.asarray(batch["radius"].is_valid())
        boundaries = (
            np.flatnonzero((cells[1:] != cells[:-1]) | (is_query[1:] != is_query[:-1]))
            + 1
        )
        for start, end in pairwise([0, *boundaries, batch.num_rows]):
            if cells[start] != current_cell:
                current_cell, members = cells[start], []
            if not is_query[start]:
                members.append(batch[start:end])
            elif members:
                neighbours = search_nearest(
                    batch[start:end], pa.Table.from_batches(members), k
                )
                yield from neighbours.to_batches()
