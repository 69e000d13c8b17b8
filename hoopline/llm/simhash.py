"""Near-duplicate clustering with SimHash (Charikar, 2002) and a byte-position inverted index.

Fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. The index has
one posting list per position and byte value. Candidate pairs are counted across those lists, and
pairs with enough matching bytes are verified by Hamming distance.

A single posting list holds 1/256 of the corpus, so the index is partitioned before it is searched:
a *block* is the intersection of the lists for a pair's first few matching bytes, and contains the
posting lists for the later positions. Blocking loses no matches. Identical fingerprints are indexed
once, and each task emits a spanning forest instead of every matching pair.

A large cluster of near duplicates skews its blocks, so these are searched in bounded *tiles*, in
two passes. The first compares neighbours in sort order, which connects most of the cluster. The
second compares all remaining pairs, skipping those within the block's largest connected component.
"""

import math
import string
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.llm.frames import (
    DOCUMENT_KEY,
    find_skewed_keys,
    document_key,
    store,
    unique_column_name,
)
from hoopline.llm.ragged import segment_ids, chunk_slices, concat_ranges, run_offsets
from hoopline.llm.words import split_words
from hoopline.operators.graph import connected_components, min_connected_nodes
from hoopline.operators.joins import skew_safe_join
from hoopline.operators.reshape import repeat_rows

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 256

_BYTES = 8
_BLOCK_KEY = ("bytes", "positions")
_TILE_KEY = (*_BLOCK_KEY, "tile")
_PAIR_BATCH_SIZE = 1 << 19
_SORTING_MASKS = 4


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each document's key, ``doc_id``, 64-bit ``fingerprint`` and input count ``n_rows``.

    A bit is set if it is set in the XXH64 of more than half the shingles, after ASCII lowercasing.
    A text shorter than ``shingle_words`` is one shingle, and a text with no words has fingerprint 0.
    """
    words, start = F.col("words"), F.col("start")
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0)))
    shingle = F.concat_ws(" ", *[F.get(words, start + n) for n in range(shingle_words)])
    hashes = (
        docs.select(*document_key(), "doc_id", split_words(lowercased).alias("words"))
        .withColumn("start", F.explode(starts))
        .withColumn("hash", F.when(F.size(words) > 0, F.xxhash64(shingle)).otherwise(0))
    )

    # Pack two 32-bit counters into a long, so that each sum counts both bit i and bit i + 32.
    votes = [
        F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(1 << 32 | 1)).alias(
            f"votes_{bit}"
        )
        for bit in range(32)
    ]

    def get_majority_bit(bit: int) -> Column:
        count = F.shiftright(f"votes_{bit % 32}", bit - bit % 32).bitwiseAND(2**32 - 1)
        return F.shiftleft((2 * count > F.col("n_shingles")).cast("long"), bit)

    fingerprint = reduce(lambda a, b: a.bitwiseOR(b), map(get_majority_bit, range(64)))
    return (
        hashes.groupBy(*DOCUMENT_KEY, "doc_id")
        .agg(
            F.count("*").alias("n_shingles"),
            F.count_if(start == 0).alias("n_rows"),
            *votes,
        )
        .select(*DOCUMENT_KEY, "doc_id", fingerprint.alias("fingerprint"), "n_rows")
    )


def _assign_blocks(
    unique_fingerprints: DataFrame, min_matches: int, tile_rows: int
) -> DataFrame:
    """Assign each fingerprint to one block per possible set of first matching byte positions.

    Blocking keys use two bytes, or more if the average block would exceed a tile, capped at
    ``min_matches``.
    """
    n_required = math.ceil(
        math.log(max(unique_fingerprints.count(), 1) / tile_rows, 256)
    )
    n_key_bytes = min(max(n_required, 2), min_matches)
    block_keys = []
    for key_positions in combinations(
        range(_BYTES - min_matches + n_key_bytes), n_key_bytes
    ):
        mask = bytes(255 * (position in key_positions) for position in range(_BYTES))
        key_bytes = F.col("fingerprint").bitwiseAND(
            int.from_bytes(mask, "little", signed=True)
        )
        positions = F.lit(sum(1 << position for position in key_positions))
        block_keys.append(
            F.struct(positions.alias("positions"), key_bytes.alias("bytes"))
        )
    return unique_fingerprints.select("fingerprint", F.inline(F.array(*block_keys)))


def _partition_by_tile(tiles: DataFrame) -> DataFrame:
    return tiles.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY)


def _neighbour_tiles(blocks: DataFrame, tile_rows: int) -> DataFrame:
    """Sort each block and split it into tiles of adjacent fingerprints that share additional bits.

    Each block sorts by different bit masks, so its tiles connect the tiles of other blocks.
    """
    masks = [F.xxhash64(*_BLOCK_KEY, F.lit(salt)) for salt in range(_SORTING_MASKS)]
    sort_keys = (
        *_BLOCK_KEY,
        *map(F.col("fingerprint").bitwiseAND, masks),
        "fingerprint",
    )
    ordered = blocks.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return ordered.withColumn(
        "tile", F.expr(f"monotonically_increasing_id() div {tile_rows}")
    )


def _remaining_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Build tiles that cover every pair in a block, except pairs within its largest ``component``.

    Members of other components are hashed into the first buckets, and the largest component into
    the later ones. Each of the first buckets forms a tile with every bucket.
    """
    size = F.col("count")
    bucket = F.col("part")
    other_bucket = F.col("other")
    component_sizes = members.groupBy(*_BLOCK_KEY, "component").count()
    block_stats = component_sizes.groupBy(*_BLOCK_KEY).agg(
        F.max(F.struct(size, "component"))["component"].alias("main"),
        F.ceil(F.max(size) / tile_rows).alias("n_main"),
        F.ceil((F.sum(size) - F.max(size)) / tile_rows).alias("n_rest"),
    )
    is_main = F.col("component") == F.col("main")
    bucket_hash = F.xxhash64("fingerprint")
    n_main, n_rest = F.col("n_main"), F.col("n_rest")
    assigned_bucket = F.when(is_main, n_rest + F.pmod(bucket_hash, n_main)).otherwise(
        F.pmod(bucket_hash, n_rest)
    )
    n_replicas = F.when(is_main, n_rest).otherwise(n_rest + n_main)
    tile_id = F.shiftleft(F.least(bucket, other_bucket), 32) + F.greatest(
        bucket, other_bucket
    )
    return _partition_by_tile(
        skew_safe_join(members, block_stats.filter(n_rest > 0), _BLOCK_KEY, "inner")
        .withColumn("part", assigned_bucket)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .select(*_BLOCK_KEY, tile_id.alias("tile"), "fingerprint")
    )


def _count_shared_bytes(
    simhashes: np.ndarray, positions: np.ndarray, tile_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row pairs that share a posting list within a tile, with their matching byte counts.

    Only positions after the blocking key are indexed. Earlier matches belong to another block.
    """
    row, position = np.nonzero(positions[:, None] < (1 << np.arange(_BYTES)))
    byte = (simhashes[row] >> (8 * position)) & 255
    posting_keys = (tile_ids[row] * _BYTES + position) * 256 + byte
    order = np.argsort(posting_keys, kind="stable")
    a, b = (
        row[order][indices]
        for indices in _pairs_within(run_offsets(posting_keys[order]))
    )
    pairs, n_lists = np.unique(a * len(simhashes) + b, return_counts=True)
    a, b = np.divmod(pairs, len(simhashes))
    return a, b, n_lists + np.bitwise_count(positions[a])


def _pairs_within(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    indices = np.arange(offsets[-1])
    n_following = np.repeat(offsets[1:], np.diff(offsets)) - indices - 1
    return np.repeat(indices, n_following), concat_ranges(indices + 1, n_following)


def _spanning_forests(
    tiles: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges for the matching pairs in each tile. Tiles must be complete."""
    offsets = run_offsets(*[tiles[name].to_numpy() for name in _TILE_KEY])
    min_matches = _BYTES - max_distance
    for chunk in chunk_slices(np.diff(offsets) ** 2, _PAIR_BATCH_SIZE):
        bounds = offsets[chunk.start : chunk.stop + 1]
        rows = tiles[bounds[0] : bounds[-1]]
        simhashes = rows["fingerprint"].to_numpy()
        positions = rows["positions"].to_numpy()
        if np.bitwise_count(positions[0]) == min_matches:
            a, b = _pairs_within(bounds - bounds[0])
        else:
            a, b, n_matches = _count_shared_bytes(
                simhashes, positions, segment_ids(bounds)
            )
            a = a[n_matches >= min_matches]
            b = b[n_matches >= min_matches]
        is_match = (
            np.bitwise_count((simhashes[a] ^ simhashes[b]).view(np.uint64))
            <= max_distance
        )
        roots = simhashes[min_connected_nodes(len(simhashes), a[is_match], b[is_match])]
        yield pa.record_batch(
            {"a": roots[roots != simhashes], "b": simhashes[roots != simhashes]}
        )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from sorted tiles, buffering each batch's last tile as it may span batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = run_offsets(*[rows[name].to_numpy() for name in _TILE_KEY])[
            -2
        ]
        yield from _spanning_forests(rows[:last_tile_start], max_distance)
        pending = [rows[last_tile_start:]]
    for rows in pending:
        yield from _spanning_forests(rows, max_distance)


def _find_edges(tiles: DataFrame, max_distance: int) -> DataFrame:
    return tiles.mapInArrow(
        partial(_link_tiles, max_distance=max_distance), "a long, b long"
    )


def _join_labels(
    df: DataFrame, node: str, labels: DataFrame, name: str = "component"
) -> DataFrame:
    """Set the column ``name`` to the label of each row's ``node``, defaulting to the node itself."""
    joined = skew_safe_join(df, labels.toDF(node, "_label"), [node])
    return joined.withColumn(name, F.coalesce("_label", node)).drop("_label")


def fingerprint_components(
    df: DataFrame, max_distance: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add a ``component`` column identifying the connected component of each ``fingerprint``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``tile_rows``
    limits the work per tile and does not affect the result.
    """
    if not 0 <= max_distance < _BYTES:
        raise ValueError("a shared byte is guaranteed only for distances from 0 to 7")
    unique_fingerprints = store(df.select("fingerprint").distinct())
    blocks = _assign_blocks(unique_fingerprints, _BYTES - max_distance, tile_rows)
    skewed_keys = find_skewed_keys(blocks, _BLOCK_KEY, tile_rows)
    small_blocks = skew_safe_join(
        blocks, skewed_keys, _BLOCK_KEY, "left_anti"
    ).withColumn("tile", F.lit(0))
    skewed_blocks = skew_safe_join(blocks, skewed_keys, _BLOCK_KEY, "left_semi")
    edges = _find_edges(_partition_by_tile(small_blocks), max_distance)
    edges = edges.union(
        _find_edges(_neighbour_tiles(skewed_blocks, tile_rows), max_distance)
    )
    labels = store(connected_components(store(edges.distinct())))

    members = store(_join_labels(skewed_blocks, "fingerprint", labels))
    edges = _find_edges(_remaining_tiles(members, tile_rows), max_distance).distinct()
    edges = _join_labels(_join_labels(edges, "a", labels, "a"), "b", labels, "b")
    merged_labels = connected_components(store(edges.filter("a != b").distinct()))
    return _join_labels(
        _join_labels(df, "fingerprint", labels), "component", merged_labels
    )


def near_duplicate_clusters(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its cluster's minimum id).

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Duplicate rows
    are preserved, and sharing an id does not make rows match. Rows with null ids are clustered too,
    but ``component_id`` is null only if every id in the cluster is. Other columns are ignored.
    """
    members = store(
        fingerprint_components(store(fingerprints(docs, shingle_words)), max_distance)
    )
    min_ids = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    clusters = skew_safe_join(members, min_ids, ["component"])
    return repeat_rows(
        clusters.select("doc_id", "fingerprint", "component_id", "n_rows"), "n_rows"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from ``near_duplicate_clusters``.

    The row with the smallest id is kept, with nulls last. Ties are broken by the lowest text hash.
    """
    members = fingerprint_components(
        store(fingerprints(docs, shingle_words)), max_distance
    )
    key_cols = [unique_column_name(docs, name) for name in DOCUMENT_KEY]
    representatives = members.groupBy("component").agg(
        F.min(F.struct(*DOCUMENT_KEY)).alias("first")
    )
    unique_docs = docs.withColumns(dict(zip(key_cols, document_key()))).dropDuplicates(
        key_cols
    )
    return unique_docs.join(
        representatives.select("first.*").toDF(*key_cols), key_cols
    ).drop(*key_cols)
