"""Exact nearest-neighbour search over 64-bit codes by multi-index hashing (Norouzi et al., 2012).

Codes are split into m segments, each with its own hash table. Once all tables have been probed up
to radius r, every code within Hamming distance m * (r + 1) - 1 of the query has been seen. The
radius grows by one per pass, and a query is resolved when its k-th verified distance is in range.

Each table is partitioned into *cells* by the leading bits of its segment. A query is routed only to
the cells within the radius, where a task flips the remaining bits and returns its top k matches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.llm.frames import store, salt_skewed_keys
from hoopline.llm.ragged import (
    offsets_from_lengths,
    chunk_slices,
    concat_ranges,
    run_offsets,
)
from hoopline.operators.joins import skew_safe_join
from hoopline.operators.reshape import union_by_name
from hoopline.operators.selection import top_k_per_group

BITS = 64
CELL_ROWS = 4096

_CELL_KEY = ("segment", "cell")
_PROBE_BATCH_SIZE = 1 << 20
_MATCH_SCHEMA = "query long, id long, distance int"


def sign_code(vector: Column) -> Column:
    """Encode a vector in 64 bits: bit i is set if components i, i + 64, ... have a positive sum.

    Null and NaN components count as 0. A null vector returns null.
    """

    def encode_bit(code: Column, bit: Column) -> Column:
        indices = F.sequence(bit, F.greatest(F.size(vector) - 1, bit), F.lit(BITS))
        total = F.aggregate(
            indices, F.lit(0.0), lambda acc, i: acc + _component_or_zero(vector, i)
        )
        is_set = (F.nanvl(total, F.lit(0.0)) > 0).cast("long")
        return code.bitwiseOR(F.call_function("shiftleft", is_set, bit))

    code = F.aggregate(F.lit(list(range(BITS))), F.lit(0).cast("long"), encode_bit)
    return F.when(vector.isNotNull(), code)


def _component_or_zero(vector: Column, index: Column) -> Column:
    return F.coalesce(
        F.nanvl(F.get(vector, index).cast("double"), F.lit(0.0)), F.lit(0.0)
    )


@dataclass(frozen=True)
class _Layout:
    """Segment s spans bits ``[edges[s], edges[s + 1])``. Its top ``cell_bits`` identify the cell."""

    edges: list[int]
    cell_bits: int

    @classmethod
    def for_rows(cls, n_rows: int, cell_rows: int) -> "_Layout":
        """Choose segments of about log2(n_rows) bits, so that each bucket holds only a few codes."""
        n_segments = math.ceil(BITS / math.log2(max(n_rows, 256)))
        cell_bits = math.ceil(math.log2(max(n_rows / cell_rows, 1)))
        edges = [BITS * segment // n_segments for segment in range(n_segments + 1)]
        return cls(edges, min(cell_bits, BITS // n_segments))

    @property
    def n_segments(self) -> int:
        return len(self.edges) - 1

    def cells(self, code_col: str) -> Column:
        """Explode a code into one row per segment, with the cell it belongs to."""
        cells = [
            F.shiftrightunsigned(code_col, end - self.cell_bits).bitwiseAND(
                2**self.cell_bits - 1
            )
            for end in self.edges[1:]
        ]
        return F.posexplode(F.array(*cells)).alias(*_CELL_KEY)

    def flips(self, radius: int) -> Column:
        """Return an array of all XOR masks that flip at most ``radius`` of a cell's bits."""

        def extend_masks(masks: Column, bit: Column) -> Column:
            extendable = F.filter(masks, lambda mask: F.bit_count(mask) < radius)
            return F.concat(
                masks, F.transform(extendable, lambda mask: mask.bitwiseOR(bit))
            )

        bits = F.lit([1 << bit for bit in range(self.cell_bits)]).cast("array<long>")
        return F.aggregate(bits, F.lit([0]).cast("array<long>"), extend_masks)


def _group_into_blocks(df: DataFrame, output_col: str, cell_rows: int) -> DataFrame:
    """Group each cell's rows into arrays of about ``cell_rows`` or fewer."""
    row_struct = F.struct(*[column for column in df.columns if column not in _CELL_KEY])
    grouped = salt_skewed_keys(df, _CELL_KEY, cell_rows).groupBy(*_CELL_KEY, "part")
    return grouped.agg(F.collect_list(row_struct).alias(output_col)).drop("part")


def _probe_cell(
    entries: pa.StructArray, probes: pa.StructArray, shift: int, width: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Probe buckets exactly ``n_flips`` bits from each query's bucket; yield its verified top k."""
    ids, codes = (entries.field(name).to_numpy() for name in ("id", "code"))
    queries, bounds, n_flips = (
        probes.field(n).to_numpy() for n in ("query", "bound", "n_flips")
    )
    entry_buckets, query_buckets = (
        (values >> shift) & ((1 << width) - 1) for values in (codes, queries)
    )
    bucket_order = np.argsort(entry_buckets)
    sizes = np.bincount(entry_buckets, minlength=1 << width)
    starts = offsets_from_lengths(sizes)
    popcounts = np.bitwise_count(np.arange(1 << width))
    for popcount in np.unique(n_flips):
        masks = np.flatnonzero(popcounts == popcount)
        active_idx = np.flatnonzero(n_flips == popcount)
        for chunk in chunk_slices(
            np.full(len(active_idx), len(masks) + len(ids)), _PROBE_BATCH_SIZE
        ):
            probed = query_buckets[active_idx[chunk], None] ^ masks
            entry_idx = bucket_order[
                concat_ranges(starts[probed].ravel(), sizes[probed].ravel())
            ]
            query_idx = np.repeat(active_idx[chunk], sizes[probed].sum(axis=1))
            distances = np.bitwise_count(
                (codes[entry_idx] ^ queries[query_idx]).view(np.uint64)
            )
            matches = np.flatnonzero(distances <= bounds[query_idx])
            matches = matches[
                np.lexsort(
                    (ids[entry_idx[matches]], distances[matches], query_idx[matches])
                )
            ]
            top_k = matches[
                concat_ranges(0, np.diff(run_offsets(query_idx[matches]))) < k
            ]
            columns = [
                queries[query_idx[top_k]],
                ids[entry_idx[top_k]],
                distances[top_k].astype(np.int32),
            ]
            yield pa.record_batch(columns, ["query", "id", "distance"])


def _probe(
    batches: Iterator[pa.RecordBatch], layout: _Layout, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment, entries, probes in zip(
            batch["segment"], batch["entries"], batch["probes"]
        ):
            start_bit, end_bit = layout.edges[segment.as_py() : segment.as_py() + 2]
            width = end_bit - start_bit - layout.cell_bits
            yield from _probe_cell(entries.values, probes.values, start_bit, width, k)


def _search(codes: DataFrame, queries: DataFrame, k: int, cell_rows: int) -> DataFrame:
    """Find the top-k distances and ids for each distinct ``query`` code, as the array ``best``."""
    n_rows = codes.count()
    layout = _Layout.for_rows(n_rows, cell_rows)
    k = min(k, n_rows)
    empty_array = F.array().cast("array<struct<distance: int, id: long>>")
    pending = queries.withColumns({"best": empty_array, "bound": F.lit(BITS)})
    if not n_rows:
        return pending
    index = store(
        _group_into_blocks(
            codes.select("*", layout.cells("code")), "entries", cell_rows
        )
    )
    resolved = []
    while not (resolved and pending.isEmpty()):
        radius = len(resolved)
        probes = (
            pending.select(
                "query", "bound", F.explode(layout.flips(radius)).alias("flip")
            )
            .select("*", layout.cells("query"))
            .withColumn("cell", F.col("cell").bitwiseXOR(F.col("flip")))
            .select(
                *_CELL_KEY,
                "query",
                "bound",
                (radius - F.bit_count("flip")).alias("n_flips")
            )
        )
        block_pairs = index.join(
            _group_into_blocks(probes, "probes", cell_rows), list(_CELL_KEY)
        )
        matches = block_pairs.mapInArrow(
            partial(_probe, layout=layout, k=k), _MATCH_SCHEMA
        ).distinct()
        new_top_k = top_k_per_group(matches, ["query"], ["distance", "id"], k)
        new_top_k = new_top_k.groupBy("query").agg(
            F.collect_list(F.struct("distance", "id")).alias("new")
        )
        top_k = F.slice(
            F.array_sort(F.array_union("best", F.coalesce("new", empty_array))), 1, k
        )
        merged = store(
            pending.join(new_top_k, "query", "left")
            .select("query", top_k.alias("best"))
            .withColumn(
                "bound", F.coalesce(F.get("best", k - 1)["distance"], F.lit(BITS))
            )
        )
        is_resolved = F.col("bound") < layout.n_segments * (radius + 1)
        resolved.append(merged.filter(is_resolved))
        pending = merged.filter(~is_resolved)
    return union_by_name(*resolved)


def nearest_codes(
    corpus: DataFrame, queries: DataFrame, k: int, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return each query's ``k`` nearest rows as ``query_id``, ``rank``, ``id`` and ``distance``.

    Both inputs need the long columns ``id`` and ``code``; other columns are ignored. Ties go to the
    smaller id, and a query that is in the corpus matches itself. Rows are deduplicated, and those
    with a null id or code are dropped. A corpus with fewer than ``k`` rows is returned in full, and
    an empty one gives no results. ``cell_rows`` bounds the work per step without affecting results.

    Only the ``k`` smallest ids per code can be neighbours, and identical query codes share one
    result, so a large group of duplicates costs no more than a small one.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus, queries = (
        df.select(F.col("id").cast("long"), F.col("code").cast("long"))
        for df in (corpus, queries)
    )
    corpus, queries = (
        store(corpus).dropna().distinct(),
        store(queries).dropna().distinct(),
    )
    codes = store(top_k_per_group(corpus, ["code"], ["id"], k).drop("place"))
    query_codes = queries.toDF("query_id", "query")
    neighbours = _search(codes, query_codes.select("query").distinct(), k, cell_rows)
    return (
        skew_safe_join(query_codes, neighbours, ["query"], "inner")
        .select("query_id", F.posexplode("best").alias("place", "find"))
        .select(
            "query_id", (F.col("place") + 1).alias("rank"), "find.id", "find.distance"
        )
    )
