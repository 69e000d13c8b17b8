"""Size-limited stratified sampling of labelled texts for training classifiers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.llm.frames import valid_text
from hoopline.operators.joins import skew_safe_join

_HASH_BUCKETS = 2**40


@dataclass(frozen=True)
class SampleBounds:
    """Limits on the rows and bytes of text collected to the driver for training.

    Texts are never truncated, so any text larger than an eighth of ``max_bytes`` is excluded.
    """

    max_rows: int = 8000
    max_bytes: int = 16 * 1024 * 1024


DEFAULT_BOUNDS = SampleBounds()


@dataclass(frozen=True)
class Sample:
    """Distinct texts in random order, with labels encoded as indices into ``classes``.

    Rare classes are sampled at a higher rate than common ones. ``class_weights`` corrects for this
    and averages 1 over the sample.
    """

    texts: pa.Array
    labels: np.ndarray
    classes: list
    class_weights: np.ndarray


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% evaluation holdout. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )


def training_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is non-null and outside the holdout set."""
    return df.filter(F.col("doc_id").isNotNull() & ~is_held_out())


def _text_or_empty() -> Column:
    return F.coalesce(valid_text(), F.lit(""))


def _sampling_metadata(docs: DataFrame, extra_col: Column | str) -> DataFrame:
    text_hash = F.xxhash64(_text_or_empty()).alias("lot")
    size = F.octet_length(_text_or_empty()).alias("size")
    return docs.select(text_hash, size, extra_col)


def _draw_sample(docs: DataFrame, examples: DataFrame, bounds: SampleBounds) -> Sample:
    """Sample the metadata rows in ``examples`` by text hash, then fetch only the sampled texts."""
    is_eligible = F.col("label").isNotNull() & (F.col("size") <= bounds.max_bytes // 8)
    examples = (
        examples.filter(is_eligible).select("lot", "size", "label").distinct().persist()
    )
    try:
        class_counts = examples.groupBy("label").count()
        approx_class_rank = (
            F.pmod("lot", F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS * F.col("count")
        )
        sampled = (
            skew_safe_join(examples, class_counts, ["label"], "inner")
            .filter(approx_class_rank < bounds.max_rows)
            .orderBy(approx_class_rank, "lot", "label")
            .limit(bounds.max_rows)
            .toArrow()
        )
    finally:
        examples.unpersist()
    sampled = sampled.filter(
        np.cumsum(sampled["size"].to_numpy()) <= bounds.max_bytes
    ).sort_by("lot")

    hashes = docs.sparkSession.createDataFrame(sampled.select(["lot"]))
    matched = _sampling_metadata(docs, _text_or_empty().alias("text")).join(
        F.broadcast(hashes), "lot", "left_semi"
    )
    fetched = matched.select("lot", "text").distinct().toArrow()
    texts = (
        fetched["text"]
        .take(pc.index_in(sampled["lot"], fetched["lot"]))
        .combine_chunks()
    )
    classes, first_indices, labels, n_sampled = np.unique(
        sampled["label"].to_numpy(),
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    totals = sampled["count"].to_numpy()[first_indices]
    return Sample(
        texts, labels, classes.tolist(), totals / totals.sum() * len(labels) / n_sampled
    )


def sample_by_column(
    docs: DataFrame, label_col: str, bounds: SampleBounds = DEFAULT_BOUNDS
) -> Sample:
    """Sample documents stratified by ``label_col``, ignoring null labels."""
    return _draw_sample(
        docs, _sampling_metadata(docs, F.col(label_col).alias("label")), bounds
    )


def sample_by_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    bounds: SampleBounds = DEFAULT_BOUNDS,
) -> Sample:
    """Join ``labels`` on ``doc_id`` and sample the documents whose ``label_col`` is 0 or 1.

    Duplicate labels count once. A text with both labels is an example of each class.
    """
    doc_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    doc_labels = doc_labels.filter(F.col("label").isin(0, 1)).distinct()
    return _draw_sample(
        docs,
        skew_safe_join(
            _sampling_metadata(docs, "doc_id"), doc_labels, ["doc_id"], "inner"
        ),
        bounds,
    )
