"""Test regex and skip-chain CRF detection of PII. All personal data here is synthetic."""

import hashlib
import itertools
import re
import time
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopline.llm import pii
from hoopline.llm.jobs import personal_data
from hoopline.llm.pii_examples import generate_synthetic_examples
from hoopline.llm.pii_patterns import pattern_spans
from hoopline.llm.skip_chain import CHAIN, SKIP, Graph, SkipChainCRF
from tests.comparison import assert_rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    random_text,
    read_rows,
    table,
    with_clashing_columns,
)

CARD = "4111111111111111"
KEY = "0123456789abcdef0123456789abcdef"
VOLE_NAME_TAGS = [("name", "Vole")] * 2
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    if kind == "card":
        doubled = [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]
        return 13 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    matches = [
        (kind, m)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


def tag_text(text: str, tagger: SkipChainCRF | None = None) -> list[tuple[str, str]]:
    (spans,) = pii.tagged_spans(pa.array([text]), tagger or pii.starter_tagger())
    return [(kind, text[start:end]) for kind, start, end in spans]


@settings(deadline=None, database=None, derandomize=True, max_examples=1000)
@given(
    st.lists(
        st.sampled_from([*"a_@.-+ (é1", "a@b.c", "1.2", "256", "007", "+4912345", CARD])
    )
)
def test_pattern_spans_match_reference(parts):
    assert pattern_spans("".join(parts)) == reference_spans("".join(parts))


def test_pattern_matching_takes_linear_time_on_repeated_characters():
    start_time = time.process_time()
    for text in (
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1.1.1." + "9" * 9000,
        "+1" + "(" * 300_000,
    ):
        assert pattern_spans(text) == []
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("n_edges, tolerance", [(3, 1e-3), (4, 0.03)])
def test_marginals_match_enumeration_on_tree_and_cyclic_graphs(n_edges, tolerance):
    rng = np.random.default_rng(0)
    crf = SkipChainCRF(rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3)))
    edges = [(0, 1, CHAIN), (2, 3, CHAIN), (0, 2, SKIP), (1, 3, SKIP)][:n_edges]
    exact = np.zeros((4, 3))
    for labels in itertools.product(range(3), repeat=4):
        score = crf.node_weights[range(4), labels].sum()
        score += sum(
            crf.edge_weights[kind, labels[a], labels[b]] for a, b, kind in edges
        )
        exact[range(4), labels] += np.exp(score)
    node_marginals, _ = crf.marginals(Graph(np.arange(4)[:, None], *np.array(edges).T))
    assert np.allclose(node_marginals, exact / exact[0].sum(), atol=tolerance)


def test_only_skip_edges_propagate_labels_to_distant_mentions():
    text = f"Quillby left. {random_text(0, 5000)}. We met Dr. Quillby there. Later QUILLBY came back."
    assert tag_text(text) == [
        ("name", "Quillby"),
        ("name", "Quillby"),
        ("name", "QUILLBY"),
    ]
    tagger = pii.starter_tagger()
    chain_only = replace(tagger, edge_weights=tagger.edge_weights * [[[1]], [[0]]])
    assert len(tag_text(text, chain_only)) <= 1


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Dear Åsa Öberg, “Öberg’s” file", [("name", "Åsa Öberg"), ("name", "Öberg")]),
        (f'token = "{KEY}" and again {KEY}.', [("secret", KEY)] * 2),
        ("my password is hunter22, so try hunter22", [("secret", "hunter22")] * 2),
        ("username: kite77\nkite77 logged in", [("user", "kite77")] * 2),
        ("passport number 123456789", [("id", "123456789")]),
        ("Ms. Vole came. " + "Then Vole left. " * 200, [("name", "Vole")] * 201),
        (
            f"Dear Customer, the key point is commit {KEY}. She said hello. Paris is big.",
            [],
        ),
        ("Licensed under the Apache License, Version 2.0.", []),
        ("Sales rose. Write to sales@example.org. Sales will answer.", []),
        ("For help, write to for.43@example.org.", []),
        (
            "Write to vole@example.org, and ask Vole or wait for Vole.",
            [("name", "vole"), *VOLE_NAME_TAGS],
        ),
        ("", []),
    ],
    ids=range(12),
)
def test_tags_handwritten_examples(text, expected):
    assert tag_text(text) == expected


def test_crf_accuracy_on_held_out_examples():
    examples = generate_synthetic_examples(200, seed=1)
    texts = [text for text, _ in examples]

    def get_char_labels(spans_by_doc) -> set:
        spans = [
            (doc_index, *span)
            for doc_index, doc_spans in enumerate(spans_by_doc)
            for span in doc_spans
        ]
        return {
            (doc, kind, i)
            for doc, kind, start, end in spans
            for i in range(start, end)
            if texts[doc][i].isalnum()
        }

    predicted = get_char_labels(pii.tagged_spans(pa.array(texts), pii.starter_tagger()))
    expected = get_char_labels(spans for _, spans in examples)
    assert len(predicted & expected) / len(predicted | expected) >= 0.95


def test_report_includes_all_pattern_spans_without_flagging_clean_text(
    spark, medium_data
):
    report = {row.doc_id: row for row in personal_data(spark, medium_data).collect()}
    for document in read_rows(medium_data, "documents"):
        row, text = report.pop(document["doc_id"]), document["text"]
        spans = reference_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row.spans.startswith(serialized) and ("secret" in row.spans) == (
            "token = " in text
        )
        assert not row.spans or re.search("[0-9]", text)
    assert not report


def test_masking_handles_edge_case_rows(spark):
    long_text = random_text(0, 250_000)
    cases = [
        *[(1, "😀 ada.finch@example.org, says Finch", "😀 [EMAIL], says [NAME]")] * 2,
        (None, f"+1 (555) 555-0100 {CARD}", "[PHONE] [ID]"),
        (2, None, None),
        (2, "", ""),
        (3, f"{long_text} 192.0.2.1", f"{long_text} [IP]"),
    ]
    docs = with_clashing_columns(table(spark, [case[:2] for case in cases]), "spans")
    masked = pii.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert_rows(masked.select("doc_id", "text"), [case[::2] for case in cases])
    assert_clashing_columns_preserved(
        tagged_rows := pii.mark_personal_data(docs).collect()
    )
    assert tagged_rows[0].spans == [("email", 2, 23), ("name", 30, 35)]
    assert pii.mark_personal_data(table(spark, [])).collect() == []


def test_invalid_utf8_byte_counts_as_one_character(spark):
    # The text is corrupted on purpose.
    docs = spark.sql("SELECT concat(CAST(X'FF' AS STRING), ' 192.0.2.1') AS text")
    assert pii.mark_personal_data(docs).select("spans").first().spans == [("ip", 2, 11)]
