"""Tests for benchmark decontamination, on hand-written documents and against reference SQL."""

import pickle

import numpy as np
import pyarrow as pa
import pytest

from hoopline.llm import decontamination
from hoopline.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from hoopline.llm.jobs import benchmark_overlap
from hoopline.llm.words import Words
from tests.comparison import assert_rows, final_plan
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    assert_matches_sql,
    random_text,
    table,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [
    (9, "one two three four"),
    (10, "Three, four; FIVE"),
    (10, "three four five"),
]
BENCHMARK_ITEMS += [(2, "Größe"), (3, None), (4, "?!"), (None, "no id")]
LONG_TEXT = random_text(0, 300_000, "xyz")


@pytest.fixture
def benchmark(spark):
    return with_clashing_columns(
        table(spark, BENCHMARK_ITEMS, "item_id long, text string")
    )


def test_benchmark_overlap_matches_sql_without_shuffle(spark, medium_data):
    report = benchmark_overlap(spark, medium_data)
    assert_matches_sql(report, "benchmark_overlap", medium_data)
    assert (
        "Exchange" not in final_plan(report)
        and not report.filter("contaminated").isEmpty()
    )


@pytest.mark.parametrize("max_index_bytes", [1000, 30])
def test_handles_edge_cases_with_single_or_sharded_index(
    spark, benchmark, max_index_bytes
):
    contaminated_text = "Ω: ONE two-three\nfour five six"
    end = len(LONG_TEXT) + 6
    expected = [
        (1, contaminated_text, 7, 5, ["10", "9"], [{"start": 3, "end": 26}], "Ω:  six"),
        (1, contaminated_text, 7, 5, ["10", "9"], [{"start": 3, "end": 26}], "Ω:  six"),
        (2, "one two", 2, 0, [], [], "one two"),
        (2, "three GRÖßE", 2, 0, [], [], "three GRÖßE"),
        (None, None, 0, 0, [], [], None),
        (3, "", 0, 0, [], [], ""),
        (4, "No id.", 2, 2, [], [{"start": 0, "end": 5}], "."),
        (
            5,
            f"{LONG_TEXT} größe",
            300_001,
            1,
            ["2"],
            [{"start": end - 5, "end": end}],
            f"{LONG_TEXT} ",
        ),
    ]
    docs = table(spark, [row[:2] for row in expected]).coalesce(1)
    assert_rows(mark_contamination(docs, benchmark, 3, max_index_bytes), expected)


def test_sharded_index_stores_hits_without_text(spark, benchmark, monkeypatch):
    original_store = decontamination.store
    stored_dfs = []

    def store_spy(df):
        stored_dfs.append(original_store(df))
        return stored_dfs[-1]

    monkeypatch.setattr(decontamination, "store", store_spy)
    rows = [(doc_id, "größe: one two three four five") for doc_id in range(50)] + [
        (50, "clean")
    ]
    docs = with_clashing_columns(table(spark, rows), "digest")
    marked_df = mark_contamination(docs, benchmark, 3, 20)
    assert marked_df.columns[: len(docs.columns)] == docs.columns
    assert_rows(marked_df, mark_contamination(docs, benchmark, 3))
    _, *hit_dfs = stored_dfs
    assert len(hit_dfs) > 1 and all(
        "text" not in df.columns and df.count() <= 1 for df in hit_dfs
    )


def test_large_index_is_compact_and_finds_every_item():
    texts = [random_text(seed, 200) for seed in range(3000)]
    items = pa.table(
        {"item_id": [str(item_id) for item_id in range(3000)], "text": texts}
    )
    index = decontamination._Index.of(items, 10)
    assert len(pickle.dumps(vars(index))) < 6 * sum(map(len, texts))
    suffixes = Words.of(pa.array([" ".join(text.split()[-10:]) for text in texts]))
    assert index.occurrences(suffixes) == [(10 * n, 10, [str(n)]) for n in range(3000)]


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    docs = with_clashing_columns(
        table(spark, [(1, "a größe b"), (2, "clean"), (3, None)]), "n_hit"
    )
    filtered_df = drop_contaminated(docs, benchmark)
    spans_removed_df = remove_contaminated_spans(docs, benchmark)
    assert_rows(filtered_df, docs.filter("doc_id > 1"))
    assert spans_removed_df.columns == docs.columns
    assert_rows(
        spans_removed_df.select("doc_id", "text"),
        [(1, "a  b"), (2, "clean"), (3, None)],
    )
    assert_clashing_columns_preserved(
        mark_contamination(docs, benchmark).filter("n_hit = 1").collect()
    )


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(Words, "hashes", lambda words: np.ones(len(words), np.uint64))
    index = decontamination._Index.of(pa.table({"item_id": ["1"], "text": ["c d"]}), 2)
    assert index.occurrences(Words.of(pa.array(["a b c d e"]))) == [(2, 2, ["1"])]


def test_handles_empty_tables(spark, benchmark):
    assert mark_contamination(table(spark, []), benchmark).collect() == []
    docs = table(spark, [(1, "one two three four")])
    assert_rows(drop_contaminated(docs, benchmark.limit(0)), docs)
