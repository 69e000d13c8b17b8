"""Detection and masking of personally identifiable information (PII).

Regexes detect fixed-format PII. A skip-chain conditional random field (CRF) also detects names,
usernames, secrets and ID numbers, including repeat mentions with no context cue nearby.
"""

from collections.abc import Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.llm.frames import apply_text_kernel, with_fields
from hoopline.llm.pii_examples import Example, generate_synthetic_examples
from hoopline.llm.pii_mentions import N_FEATURES, find_mentions
from hoopline.llm.pii_patterns import Span, pattern_spans
from hoopline.llm.ragged import coverage_mask, run_offsets
from hoopline.llm.skip_chain import CHAIN, SkipChainCRF, fit_crf
from hoopline.llm.spans import replace_spans

LABELS = ("plain", "name", "user", "secret", "id")

_PII_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long>>, masked_text string"
)


def fit_tagger(examples: Sequence[Example]) -> SkipChainCRF:
    """Fit the CRF on annotated texts whose span kinds are in ``LABELS``."""
    mentions = find_mentions(pa.array([text for text, _ in examples], pa.string()))
    labels = np.zeros(len(mentions.text), np.int64)
    for node, (text_id, token_start) in enumerate(zip(mentions.text, mentions.starts)):
        for kind, start, end in examples[text_id][1]:
            if start <= token_start < end:
                labels[node] = LABELS.index(kind)
    return fit_crf(mentions.graph, labels, N_FEATURES, len(LABELS))


@cache
def starter_tagger() -> SkipChainCRF:
    """Return the default CRF, trained on the output of ``generate_synthetic_examples``."""
    return fit_tagger(generate_synthetic_examples())


def tagged_spans(texts: pa.Array, tagger: SkipChainCRF) -> list[list[Span]]:
    """Return each text's spans of adjacent tokens sharing a label, sorted by label and start."""
    mentions = find_mentions(texts)
    graph = mentions.graph
    labels = tagger.marginals(graph)[0].argmax(axis=1)
    is_chain_start = np.ones(len(labels), bool)
    is_chain_start[graph.heads[graph.kinds == CHAIN]] = False
    runs = run_offsets(labels, np.cumsum(is_chain_start))
    spans = [[] for _ in range(len(texts))]
    for first, stop in sorted(zip(runs, runs[1:]), key=lambda run: labels[run[0]]):
        if labels[first]:
            char_range = int(mentions.starts[first]), int(mentions.ends[stop - 1])
            spans[mentions.text[first]].append((LABELS[labels[first]], *char_range))
    return spans


def _all_spans(text: str, tagged: list[Span]) -> list[Span]:
    regex_spans = pattern_spans(text)
    if regex_spans and tagged:
        is_covered = coverage_mask(
            len(text), *np.array([span[1:] for span in regex_spans]).T
        )
        tagged = [
            (kind, start, end)
            for kind, start, end in tagged
            if not is_covered[start:end].all()
        ]
    return regex_spans + tagged


def _mask_text(text: str, spans: list[Span]) -> str:
    """Mask the spans and rescan, since two adjacent numbers can fail validation as one match."""
    while spans:
        text = replace_spans(
            text, [(*char_range, f"[{kind.upper()}]") for kind, *char_range in spans]
        )
        spans = pattern_spans(text)
    return text


def _detect_pii(tagger: SkipChainCRF, texts: pa.Array) -> dict:
    strings = texts.fill_null("").to_pylist()
    spans_by_text = list(map(_all_spans, strings, tagged_spans(texts, tagger)))
    masked = [
        _mask_text(text, spans) if spans else None
        for text, spans in zip(strings, spans_by_text)
    ]
    return {"spans": spans_by_text, "masked_text": masked}


def mark_personal_data(
    docs: DataFrame, tagger: SkipChainCRF | None = None
) -> DataFrame:
    """Add the detected PII ``spans``, and ``masked_text`` with each span replaced by ``[KIND]``.

    A span has a kind and an end-exclusive character range. Regex spans come first and are always
    retained; spans from ``tagger`` follow, unless fully covered by regex spans. Overlapping spans
    are listed separately but masked as one. Null or empty text has no spans and is unchanged.
    Results depend only on the text, so duplicate rows get identical results and ids may be null.
    Does not trigger a shuffle.
    """
    annotated_df = with_fields(
        docs,
        apply_text_kernel(
            partial(_detect_pii, tagger or starter_tagger()), _PII_SCHEMA
        ),
    )
    return annotated_df.withColumn("masked_text", F.coalesce("masked_text", "text"))


def mask_personal_data(
    docs: DataFrame, tagger: SkipChainCRF | None = None
) -> DataFrame:
    """Mask PII in ``text`` using ``mark_personal_data``, preserving all rows and columns."""
    annotated_df = mark_personal_data(
        docs.select("text", F.struct("*").alias("row")), tagger
    )
    masked_row = F.col("row").withField("text", F.col("masked_text")).alias("row")
    return annotated_df.select(masked_row).select("row.*")
