"""Detect and remove benchmark contamination in training documents.

Hashes of the benchmark items' word windows (n-grams) are broadcast, so the corpus is scanned
without a shuffle. Each document window is looked up by hash, then verified against the actual words.
Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.llm.frames import (
    apply_text_kernel,
    store,
    unique_column_name,
    valid_text,
    with_fields,
)
from hoopline.llm.ragged import (
    SpanHasher,
    to_list_array,
    coverage_mask,
    offsets_from_lengths,
    run_offsets,
    segment_sums,
)
from hoopline.llm.spans import replace_spans
from hoopline.llm.words import Words, alphanumeric
from hoopline.operators.joins import broadcast_if_small
from hoopline.operators.ordered import running_totals
from hoopline.operators.reshape import union_by_name

WINDOW = 10
MAX_INDEX_BYTES = 16 * 1024 * 1024

_MIN_FILTER_BYTES = 2 * 1024 * 1024
_FILTER_BYTES_PER_WINDOW = 4
_ACCUMULATED_FIELDS = {"hit_words": "array<long>", "items": "array<string>"}
_MATCH_SCHEMA = (
    "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>,"
    " clean_text string, hit_words array<long>"
)


def _normalised_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), alphanumeric)


def _join_phrase(words: Words, start: int, size: int) -> bytes:
    bounds = zip(words.starts[start : start + size], words.ends[start : start + size])
    return b" ".join(words.data[word_start:word_end] for word_start, word_end in bounds)


def _filter_bit_positions(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Map each hash to a bit position in a bitmap whose size is a power of two."""
    return (hashes >> np.uint64(65 - (8 * len(bitmap)).bit_length())).view(np.int64)


def _join_words_with_offsets(words: Words) -> tuple[bytes, np.ndarray]:
    """Concatenate all words with a space after each, returning the bytes and the word offsets."""
    keep_mask = alphanumeric(words.data)
    normalised_bytes = np.where(keep_mask, words.data, ord(" "))
    keep_mask[words.ends] = True
    return normalised_bytes[keep_mask].tobytes(), offsets_from_lengths(
        words.ends - words.starts + 1
    )


@dataclass(frozen=True)
class _Index:
    """Flat-array index of benchmark windows, using about 25 bytes per window plus ``text``.

    ``hashes`` is sorted, and ``bitmap`` is a prefilter that rejects most other hashes. The matching
    row of ``windows`` holds the window's byte range in ``text`` and its index into ``item_ids``.
    """

    sizes: list[int]
    bitmap: np.ndarray
    hashes: np.ndarray
    windows: np.ndarray
    text: bytes
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Index":
        words = _normalised_words(items["text"].combine_chunks())
        sizes = np.minimum(words.counts, window)
        is_short = (sizes > 0) & (sizes < window)
        starts = np.concatenate(
            [words.window_starts(window), words.offsets[:-1][is_short]]
        )
        item_idx = words.text_of(starts)
        ends = starts + sizes[item_idx]
        hashes = SpanHasher(words.hashes())(starts, ends)
        n_bytes = max(_MIN_FILTER_BYTES, _FILTER_BYTES_PER_WINDOW * len(hashes))
        bitmap = np.zeros(1 << (n_bytes - 1).bit_length(), np.uint8)
        bit_idx = _filter_bit_positions(hashes, bitmap)
        np.bitwise_or.at(bitmap, bit_idx >> 3, (1 << (bit_idx & 7)).astype(np.uint8))
        text, offsets = _join_words_with_offsets(words)
        windows = np.column_stack(
            [
                c.astype(np.uint32)
                for c in (offsets[starts], offsets[ends] - 1, item_idx)
            ]
        )
        order = np.argsort(hashes)
        item_ids = items["item_id"].to_pylist()
        distinct_sizes = np.unique(sizes[sizes > 0]).tolist()
        return cls(
            distinct_sizes, bitmap, hashes[order], windows[order], text, item_ids
        )

    def _holders(self, phrase: bytes, first: int) -> list[str | None]:
        """Return the item ids of the windows that have the hash at ``first`` and equal ``phrase``."""
        stop = self.hashes.searchsorted(self.hashes[first], "right")
        windows = self.windows[first:stop].tolist()
        return [
            self.item_ids[idx]
            for start, end, idx in windows
            if self.text[start:end] == phrase
        ]

    def occurrences(self, words: Words) -> list[tuple[int, int, list[str | None]]]:
        """Return the start word index, window size and item ids of each verified match."""
        hasher = SpanHasher(words.hashes())
        matches = []
        ids_by_phrase = {}
        for size in self.sizes:
            starts = words.window_starts(size)
            hashes = hasher(starts, starts + size)
            bit_idx = _filter_bit_positions(hashes, self.bitmap)
            candidates = np.flatnonzero(self.bitmap[bit_idx >> 3] >> (bit_idx & 7) & 1)
            positions = np.searchsorted(self.hashes, hashes[candidates])
            is_indexed = self.hashes.take(positions, mode="clip") == hashes[candidates]
            for start, position in zip(
                starts[candidates[is_indexed]].tolist(), positions[is_indexed]
            ):
                if (phrase := _join_phrase(words, start, size)) not in ids_by_phrase:
                    ids_by_phrase[phrase] = self._holders(phrase, position)
                if ids_by_phrase[phrase]:
                    matches.append((start, size, ids_by_phrase[phrase]))
        return matches


def _hit_spans(words: Words, hits: np.ndarray) -> pa.ListArray:
    """Return the character span of each run of consecutive matched words, grouped by text."""
    text_idx = words.text_of(hits)
    run_bounds = run_offsets(text_idx, hits - np.arange(len(hits)))
    first, last = run_bounds[:-1], run_bounds[1:] - 1
    byte_bounds = np.stack([words.starts[hits[first]], words.ends[hits[last]]])
    spans = pa.StructArray.from_arrays(
        words.code_points(text_idx[first], byte_bounds), ["start", "end"]
    )
    return to_list_array(spans, text_idx[first], len(words.counts))


def _scan_texts(
    index: Broadcast, texts: pa.Array, hit_before: pa.Array, items_before: pa.Array
) -> dict:
    """Match the texts against one index and merge in the matches from earlier indexes."""
    words = _normalised_words(texts)
    matches = _Index(**index.value).occurrences(words)
    starts, sizes = (
        np.array([match[:2] for match in matches], np.int64).reshape(-1, 2).T
    )
    is_hit = coverage_mask(len(words), starts, starts + sizes)
    base_offsets = np.repeat(words.offsets[:-1], hit_before.value_lengths().to_numpy())
    is_hit[base_offsets + hit_before.flatten().to_numpy()] = True
    ids_by_text = [set(ids) for ids in items_before.to_pylist()]
    for text_idx, (_, _, ids) in zip(words.text_of(starts), matches):
        ids_by_text[text_idx].update(ids)

    hits = np.flatnonzero(is_hit)
    text_idx = words.text_of(hits)
    spans = _hit_spans(words, hits)
    clean_texts = [None] * len(texts)
    for i in np.unique(text_idx):
        replacements = [(span["start"], span["end"], "") for span in spans[i].as_py()]
        clean_texts[i] = replace_spans(texts[i].as_py(), replacements)
    return {
        "n_words": words.counts,
        "n_hit": segment_sums(is_hit, words.offsets, np.int64),
        "items": [sorted(ids - {None}) for ids in ids_by_text],
        "spans": spans,
        "clean_text": clean_texts,
        "hit_words": to_list_array(
            pa.array(hits - words.offsets[text_idx]), text_idx, len(texts)
        ),
    }


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the distinct items into shards that exceed ``max_bytes`` by less than one item."""
    items = benchmark.select(F.col("item_id").cast("string"), valid_text())
    items = items.filter(F.col("text").isNotNull()).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    n_shards = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 0) / max_bytes)
    if n_shards <= 1:
        return [items]
    totals = store(running_totals(items, {"through": item_bytes}, ["item_id", "text"]))
    return [
        totals.filter(F.ceil(F.col("through") / max_bytes) == i + 1)
        for i in range(n_shards)
    ]


def _broadcast_index(items: DataFrame, window: int) -> Broadcast:
    return items.sparkSession.sparkContext.broadcast(
        vars(_Index.of(items.toArrow(), window))
    )


def _match_index(index: Broadcast, earlier: Column | None = None) -> Column:
    """Match each text against the index, merging in any ``earlier`` matched words and items."""
    prior_hits = {
        name: F.array().cast(data_type)
        for name, data_type in _ACCUMULATED_FIELDS.items()
    }
    if earlier is not None:
        prior_hits = {
            name: F.coalesce(earlier[name], default)
            for name, default in prior_hits.items()
        }
    return apply_text_kernel(
        partial(_scan_texts, index), _MATCH_SCHEMA, *prior_hits.values()
    )


def _with_accumulated_hits(
    docs: DataFrame, shards: list[DataFrame], window: int, name: str
) -> DataFrame:
    """Add a struct of the words and items matched across all ``shards``, or null if none match.

    Each shard takes one corpus scan and materialises only its matches, deduplicated by text.
    """
    join_key = unique_column_name(docs, "digest")
    digest = F.unhex(F.sha2(F.col("text").cast("string"), 256))
    hits = []
    for shard in shards:
        index = _broadcast_index(shard, window)
        matched = docs.select("text", _match_index(index).alias("found")).filter(
            "found.n_hit > 0"
        )
        shard_hits = matched.select(
            digest.alias(join_key), *[f"found.{field}" for field in _ACCUMULATED_FIELDS]
        )
        hits.append(store(shard_hits.distinct()))
        index.unpersist()
    agg_exprs = [
        F.array_distinct(F.flatten(F.collect_list(field))).alias(field)
        for field in _ACCUMULATED_FIELDS
    ]
    hits_by_text = (
        union_by_name(*hits).groupBy(join_key).agg(F.struct(*agg_exprs).alias(name))
    )
    return (
        docs.withColumn(join_key, digest)
        .join(broadcast_if_small(hits_by_text), join_key, "left")
        .drop(join_key)
    )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` (``item_id`` and ``text`` rows).

    A window is ``window`` consecutive words of an item, or all of a shorter item. The added columns
    are ``n_words``, ``n_hit`` (number of words covered by a matched window), ``items`` (sorted ids
    of the matched items, as strings), ``spans`` (character ranges, end exclusive) and
    ``clean_text`` (the text with those ranges removed).

    Each row is evaluated on its own text, so duplicate rows and null ids need no special handling.
    Null or empty text in either table has no words. Duplicate items count once. An item with a null
    id still matches words, but is omitted from ``items``. About ``max_index_bytes`` of the benchmark
    is indexed and broadcast at a time. A larger benchmark gives the same result using multiple
    scans, whose matches are joined back to the documents.
    """
    match_col = unique_column_name(docs, "found")
    *prior_shards, last_shard = _split_benchmark(benchmark, max_index_bytes)
    if prior_shards:
        docs = _with_accumulated_hits(docs, prior_shards, window, match_col)
    prior_hits = F.col(match_col) if prior_shards else None
    docs = docs.withColumn(
        match_col, _match_index(_broadcast_index(last_shard, window), prior_hits)
    )
    marked = with_fields(docs, F.col(match_col).dropFields("hit_words")).drop(match_col)
    return marked.withColumn("clean_text", F.coalesce("clean_text", "text"))


def _mark_rows(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    return mark_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, window
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Drop the rows in which ``mark_contamination`` finds a match, leaving the rest unchanged."""
    return (
        _mark_rows(docs, benchmark, window).filter(F.col("n_hit") == 0).select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Remove the spans found by ``mark_contamination`` from ``text``, keeping all rows."""
    clean_row = F.col("row").withField("text", F.col("clean_text")).alias("row")
    return _mark_rows(docs, benchmark, window).select(clean_row).select("row.*")
