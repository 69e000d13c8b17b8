"""Exact substring deduplication: remove every passage that occurs earlier in the corpus.

1. Recompression assigns each sliding window of words an *anchor*, a hash that identical windows
   share. Adjacent windows usually have the same anchor and are shuffled as a single row.
2. A window with a unique anchor cannot be a duplicate, which rules out most of the corpus.
3. The remaining candidates are deduplicated by text to find their first occurrences: first as
   maximal *passages*, then as *spans* of windows with the same anchor, and finally as individual
   windows. Hashes only generate candidates, so a hash collision cannot remove a word.
4. Every window that has a shared anchor and is not a first occurrence is removed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopline.llm.frames import (
    DOCUMENT_KEY,
    find_skewed_keys,
    document_key,
    apply_text_kernel,
    store,
    text_chunks,
    unique_column_name,
    with_fields,
)
from hoopline.llm.ragged import (
    to_list_array,
    coverage_mask,
    offsets_from_lengths,
    concat_ranges,
    segment_sums,
)
from hoopline.llm.recompression import find_anchors
from hoopline.llm.words import Words, strings_from_buffers, split_words
from hoopline.operators.joins import skew_safe_join

WINDOW = 20
MAX_SPANS = 1000

_ANCHOR_SCHEMA = "id long, variant long, name long, start int, n_windows int, nth int, recurs boolean"
_PASSAGE_ANCHORS_SCHEMA = (
    "anchors array<struct<name: long, shift: long, n_windows: long>>"
)
_REMOVAL_PLAN_COLUMNS = ("starts", "ends", "firsts")


def _anchor_rows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per anchor occurrence.

    ``recurs`` flags anchors repeated within the batch. Only the first occurrence has ``nth`` 0.
    """
    for batch in batches:
        chunk_results = []
        for chunk in text_chunks(batch["text"]):
            words = Words.of(batch["text"][chunk])
            hashes, first_window, n_windows = find_anchors(words, window)
            text_ids = words.text_of(first_window)
            chunk_results.append(
                (
                    text_ids + chunk.start,
                    hashes,
                    first_window - words.offsets[text_ids],
                    n_windows,
                )
            )
        row_indices, hashes, starts, n_windows = map(
            np.concatenate, zip(*chunk_results)
        )
        anchor_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        is_first = np.diff(np.maximum.accumulate(anchor_ids), prepend=-1) > 0
        yield pa.record_batch(
            {
                **{key: batch[key].take(row_indices) for key in DOCUMENT_KEY},
                "name": hashes.view(np.int64),
                "start": starts.astype(np.int32),
                "n_windows": n_windows.astype(np.int32),
                "nth": np.where(is_first, 0, np.arange(len(row_indices))).astype(
                    np.int32
                ),
                "recurs": np.bincount(anchor_ids)[anchor_ids] > 1,
            }
        )


def _shared_ranges(texts: DataFrame, window: int) -> DataFrame:
    """Return the ``starts`` and ``ends`` of each document's window ranges with shared anchors.

    Only one occurrence of an anchor per batch is counted across batches. The rest are already known
    to be shared and are salted with ``nth``, so a frequent anchor does not become a hot key.
    """
    n_occurrences = F.count("*").over(Window.partitionBy("name", "nth"))
    starts = F.collect_list("start")
    ends = F.collect_list(F.col("start") + F.col("n_windows"))
    return (
        texts.mapInArrow(partial(_anchor_rows, window=window), _ANCHOR_SCHEMA)
        .withColumn("shared", F.col("recurs") | (n_occurrences > 1))
        .filter("shared")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.array_except(starts, ends)).alias("starts"),
            F.sort_array(F.array_except(ends, starts)).alias("ends"),
        )
    )


def _anchor_lists(texts: pa.Array, window: int) -> dict:
    words = Words.of(texts)
    hashes, first_window, n_windows = find_anchors(words, window)
    text_ids = words.text_of(first_window)
    fields = [hashes.view(np.int64), first_window - words.offsets[text_ids], n_windows]
    anchors = pa.StructArray.from_arrays(fields, ["name", "shift", "n_windows"])
    return {"anchors": to_list_array(anchors, text_ids, len(texts))}


def _excerpts(df: DataFrame, spans: Column, window: int, *extra_cols: str) -> DataFrame:
    """Explode ``spans`` (word offset and window count) into their ``text`` and location ``place``."""
    offset = F.col("shift").cast("int")
    n_words = (F.col("n_windows") + window - 1).cast("int")
    return (
        df.withColumn("words", split_words(F.col("text")))
        .select("*", F.inline(spans))
        .select(
            F.concat_ws(" ", F.slice("words", offset + 1, n_words)).alias("text"),
            F.col("place")
            .withField("start", F.col("place.start") + offset)
            .alias("place"),
            *extra_cols,
        )
    )


def _earliest_excerpts(excerpts: DataFrame, *keys: str) -> DataFrame:
    return excerpts.groupBy(*keys, "text").agg(F.min("place").alias("place"))


def _distinct_passages(
    texts: DataFrame, shared_ranges: DataFrame, window: int
) -> DataFrame:
    """Deduplicate shared ranges by ``text``, keeping the first ``place`` and adding ``anchors``."""
    candidates = skew_safe_join(texts, shared_ranges, DOCUMENT_KEY, "inner").withColumn(
        "place", F.struct(*DOCUMENT_KEY, F.lit(0).alias("start"))
    )
    spans = F.zip_with(
        "starts",
        "ends",
        lambda start, end: F.struct(
            start.alias("shift"), (end - start).alias("n_windows")
        ),
    )
    anchors = apply_text_kernel(
        partial(_anchor_lists, window=window), _PASSAGE_ANCHORS_SCHEMA
    )
    return with_fields(
        _earliest_excerpts(_excerpts(candidates, spans, window)), anchors
    )


def _first_occurrences(passages: DataFrame, window: int, max_spans: int) -> DataFrame:
    """Return, per document, the starts of the passage windows that first occur in that document.

    Identical windows share an anchor, so spans are partitioned by anchor and compared locally.
    Only the spans of skewed anchors are shuffled by text, once per deduplication step.
    """
    spans = _excerpts(passages, F.col("anchors"), window, "name", "n_windows")
    skewed_keys = find_skewed_keys(spans, ["name"], max_spans)
    single_windows = F.transform(
        F.sequence(F.lit(0), F.col("size") - 1),
        lambda offset: F.struct(offset.alias("shift"), F.lit(1).alias("n_windows")),
    )

    def find_first_locations(df: DataFrame) -> DataFrame:
        unique_spans = _earliest_excerpts(df, "name", "n_windows").withColumnRenamed(
            "n_windows", "size"
        )
        return _earliest_excerpts(
            _excerpts(unique_spans, single_windows, window, "name"), "name"
        ).select("place.*")

    unskewed = find_first_locations(
        skew_safe_join(spans, skewed_keys, ["name"], "left_anti").repartition("name")
    )
    skewed = find_first_locations(
        skew_safe_join(spans, skewed_keys, ["name"], "left_semi")
    )
    return (
        unskewed.union(skewed)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list("start").alias("firsts"))
    )


def _word_indices(words: Words, starts: pa.ListArray) -> np.ndarray:
    base_offsets = np.repeat(
        words.offsets[:-1], starts.value_lengths().fill_null(0).to_numpy()
    )
    return base_offsets + starts.flatten().to_numpy()


def _remove_repeated_words(
    texts: pa.Array, starts: pa.Array, ends: pa.Array, firsts: pa.Array, window: int
) -> dict:
    """Remove every word in a duplicate window, along with its trailing whitespace."""
    words = Words.of(texts)
    is_duplicate = coverage_mask(
        len(words), _word_indices(words, starts), _word_indices(words, ends)
    )
    is_duplicate[_word_indices(words, firsts)] = False
    duplicate_starts = np.flatnonzero(is_duplicate)
    removed = np.flatnonzero(
        coverage_mask(len(words), duplicate_starts, duplicate_starts + window)
    )

    line_feeds = words.text_offsets[1:] - 1
    next_word_starts = np.append(words.starts, len(words.data))[removed + 1]
    n_bytes = (
        np.minimum(next_word_starts, line_feeds[words.text_of(removed)])
        - words.starts[removed]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[line_feeds] = keep_mask[concat_ranges(words.starts[removed], n_bytes)] = (
        False
    )
    removed_offsets = np.searchsorted(removed, words.offsets)
    sizes = (
        np.diff(words.text_offsets)
        - 1
        - segment_sums(n_bytes, removed_offsets, np.int64)
    )
    return {
        "n_words": words.counts,
        "n_removed": np.diff(removed_offsets),
        "kept_text": strings_from_buffers(
            words.data[keep_mask], offsets_from_lengths(sizes)
        ),
    }


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, max_spans: int = MAX_SPANS
) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text``, the text with duplicate passages removed.

    A word is removed if it is part of ``window`` consecutive words that also occur earlier, either
    in a document with a smaller id or in the same document. Words are split on ASCII whitespace and
    compared without normalisation. Duplicates are detected in the input, before any removal.

    Null texts stay null, and texts shorter than ``window`` are unchanged. Rows with the same id and
    text count as one document and all get the same result. Different texts with the same id are
    ordered by hash, and null ids sort last. ``max_spans`` limits how many spans of one anchor are
    sent to a single task and does not affect the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(*document_key(), F.col("text").cast("string"))
    shared_ranges = store(_shared_ranges(texts, window))
    passages = store(_distinct_passages(texts, shared_ranges, window))
    first_occurrences = store(_first_occurrences(passages, window, max_spans))

    key_col = unique_column_name(docs, "key")
    plan_col = unique_column_name(docs, "plan")
    removal_plans = shared_ranges.join(
        first_occurrences, list(DOCUMENT_KEY), "left"
    ).select(
        F.struct(*DOCUMENT_KEY).alias(key_col),
        F.struct(*_REMOVAL_PLAN_COLUMNS).alias(plan_col),
    )
    docs_with_plans = docs.withColumn(key_col, F.struct(*document_key())).join(
        removal_plans, key_col, "left"
    )
    dedup_fields = apply_text_kernel(
        partial(_remove_repeated_words, window=window),
        "n_words long, n_removed long, kept_text string",
        *[F.col(plan_col)[name] for name in _REMOVAL_PLAN_COLUMNS],
    )
    result = with_fields(docs_with_plans, dedup_fields).drop(key_col, plan_col)
    return result.withColumn(
        "kept_text", F.when(F.col("text").isNotNull(), F.col("kept_text"))
    )
