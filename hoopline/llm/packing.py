"""Hierarchical packing of documents into training sequences of several lengths (Yao et al., 2025).

Each document is assigned to the smallest *tier* (context length) that fits it, to reduce attention
cost. Tiers are packed from largest to smallest, with leftover capacity filled from smaller tiers.
Sequences with the same tier and similar cost then form a training step, so no device sits idle.

Each task packs its own partition, one bounded *pool* of documents at a time, so no text or tokens
are shuffled. This wastes almost no space: at most one sequence per pool is not full. Steps are
assigned across the whole corpus, using one small metadata row per sequence.
"""

import os
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopline.llm.frames import store, text_chunks, valid_text
from hoopline.llm.tokenizing import ID_BYTES, CachingEncoder, pack_ids
from hoopline.operators.ordered import running_totals

Piece = tuple[int, int, int]

_SEQUENCE_SCHEMA = (
    "sequence_id long, tier int, attention_cost long, ids binary, pieces array<struct<"
    "doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


@dataclass(frozen=True)
class PackingSettings:
    """Context lengths, end-of-document token id, and token budgets per step and per pool."""

    tiers: tuple[int, ...] = (256, 512, 1024, 2048)
    end_id: int = 1
    step_tokens: int = 65_536
    pool_tokens: int = 2_000_000

    def __post_init__(self):
        sizes = (*self.tiers, self.step_tokens)
        if (
            not self.tiers
            or min(sizes) < 1
            or any(b % a for a, b in zip(sizes, sizes[1:]))
        ):
            raise ValueError("each tier must divide the next, and the last one a step")


DEFAULT_PACKING = PackingSettings()

_MAX_POOL_DOCUMENTS = 20_000


def plan_pool(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield each sequence's tier and its pieces as (length, document index, start) tuples.

    Full context windows are first split off documents that exceed the largest tier. The longest
    pending piece then starts a sequence in its tier, which is filled greedily with the longest
    pieces that fit. If none fits, the shortest piece is split and its remainder is requeued.
    """
    max_tier, pending = tiers[-1], []
    for doc_index, length in enumerate(lengths):
        remainder = length % max_tier
        for start in range(0, length - remainder, max_tier):
            yield max_tier, [(max_tier, doc_index, start)]
        if remainder:
            pending.append((remainder, doc_index, length - remainder))
    pending.sort()
    while pending:
        tier = capacity = tiers[bisect_left(tiers, pending[-1][0])]
        pieces = []
        while capacity and pending:
            length, doc_index, start = pending.pop(
                max(bisect_left(pending, (capacity + 1,)) - 1, 0)
            )
            if length > capacity:
                insort(pending, (length - capacity, doc_index, start + capacity))
            pieces.append((min(length, capacity), doc_index, start))
            capacity -= min(length, capacity)
        yield tier, pieces


def _tokenize_into_pools(
    batches: Iterator[pa.RecordBatch], vocabulary: str, settings: PackingSettings
) -> Iterator[list[tuple[int | None, bytes]]]:
    """Tokenize one partition and yield bounded pools of (``doc_id``, token ids) pairs."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = CachingEncoder(vocabulary)
    end_token = pack_ids([settings.end_id])
    pool, n_tokens = [], 0
    for batch in batches:
        for rows in text_chunks(batch["text"]):
            encoded = encoder.encode(batch["text"][rows])
            for doc_id, token_ids in zip(batch["doc_id"][rows].to_pylist(), encoded):
                pool.append((doc_id, token_ids + end_token))
                n_tokens += len(token_ids) // ID_BYTES + 1
                if n_tokens >= settings.pool_tokens or len(pool) == _MAX_POOL_DOCUMENTS:
                    yield pool
                    pool, n_tokens = [], 0
    yield pool


def _pack_batches(
    batches: Iterator[pa.RecordBatch],
    vocabulary: str,
    settings: PackingSettings,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    sequence_ids = count(TaskContext.get().partitionId() << 32)
    for pool in _tokenize_into_pools(batches, vocabulary, settings):
        lengths = [len(token_ids) // ID_BYTES for _, token_ids in pool]
        sequences = []
        for tier, planned_pieces in plan_pool(lengths, settings.tiers):
            packed_ids, pieces = b"", []
            for length, doc_index, start in planned_pieces:
                doc_id, token_ids = pool[doc_index]
                pieces.append(
                    (
                        doc_id,
                        start,
                        length,
                        lengths[doc_index],
                        len(packed_ids) // ID_BYTES,
                    )
                )
                packed_ids += token_ids[ID_BYTES * start : ID_BYTES * (start + length)]
            attention_cost = sum(length**2 for length, _, _ in planned_pieces)
            sequences.append(
                (next(sequence_ids), tier, attention_cost, packed_ids, pieces)
            )
        yield pa.RecordBatch.from_struct_array(pa.array(sequences, pa.struct(schema)))


def pack_sequences(
    docs: DataFrame, vocabulary: str, settings: PackingSettings = DEFAULT_PACKING
) -> DataFrame:
    """Tokenize and pack all documents, and write one row per sequence to the shared directory.

    Each row has a unique ``sequence_id``, its ``tier``, its ``attention_cost`` (the sum of squared
    piece lengths), its token ``ids`` (little-endian uint32, unpadded) and their source ``pieces``.
    ``vocabulary`` is the content of a tokenizer file.

    All rows are packed, including duplicates and rows with a null id. Null or empty text produces
    only the end token. Length ties are broken by input order, so which documents share a sequence
    depends on the partitioning. Extra columns are ignored.
    """
    schema = StructType.fromDDL(_SEQUENCE_SCHEMA)
    pack_partition = partial(
        _pack_batches,
        vocabulary=vocabulary,
        settings=settings,
        schema=to_arrow_schema(schema),
    )
    texts_df = docs.select(F.col("doc_id").cast("long"), valid_text())
    return store(texts_df.mapInArrow(pack_partition, schema))


def balance_steps(
    sequences_df: DataFrame, settings: PackingSettings = DEFAULT_PACKING
) -> DataFrame:
    """Assign each ``sequence_id`` to a zero-based training ``step``.

    Sequences are ordered by descending tier and attention cost. The context windows in every step
    but the last total exactly ``step_tokens``, and a step only mixes tiers at a tier boundary.
    """
    order_by = [F.desc("tier"), F.desc("attention_cost"), "sequence_id"]
    metadata_df = sequences_df.select("sequence_id", "tier", "attention_cost")
    step = F.expr(f"(through - 1) div {settings.step_tokens}").alias("step")
    return running_totals(metadata_df, {"through": F.col("tier")}, order_by).select(
        "sequence_id", step
    )


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Return one row per piece with its source, sequence position, token ``ids`` and checksum."""
    token_ids = F.col("ids").substr(
        (ID_BYTES * F.col("offset") + 1).cast("int"),
        (ID_BYTES * F.col("length")).cast("int"),
    )
    return sequences_df.select("sequence_id", "tier", "ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        token_ids.alias("ids"),
    )
