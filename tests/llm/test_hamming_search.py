"""Tests comparing multi-index hashing with brute-force nearest-neighbour search."""

import math
import random

import pytest
from pyspark.sql import functions as F

from hoopline.llm.hamming_search import nearest_codes, sign_code
from hoopline.llm.jobs import nearest_embeddings
from tests.comparison import assert_rows
from tests.llm.corpus import assert_matches_sql, table

CODES_SCHEMA = "id long, code long"


def brute_force_search(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query_code in queries:
        nearest = sorted(
            (((code ^ query_code) % 2**64).bit_count(), row_id) for row_id, code in rows
        )[:k]
        results += [
            (query_id, rank, row_id, distance)
            for rank, (distance, row_id) in enumerate(nearest, start=1)
        ]
    return results


def test_nearest_embeddings_has_full_recall(spark, medium_data):
    assert_matches_sql(
        nearest_embeddings(spark, medium_data), "nearest_embeddings", medium_data
    )


def test_multi_cell_search_handles_duplicates_near_duplicates_and_ties(spark):
    rng = random.Random(1)
    hot_code = rng.getrandbits(64)
    codes = [rng.getrandbits(64) for _ in range(1000)] + [hot_code] * 700
    codes += [
        hot_code ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(400)
    ]
    rng.shuffle(codes)
    rows = [(i - 100, code - 2**63) for i, code in enumerate(codes)]
    codes_df = table(spark, rows, CODES_SCHEMA)
    queries_df = table(spark, rows[::7], CODES_SCHEMA)
    assert_rows(
        nearest_codes(codes_df, queries_df, 5, cell_rows=40),
        brute_force_search(rows, rows[::7], 5),
    )


def test_returns_neighbours_at_any_distance_when_fewer_than_k(spark):
    codes_df = table(
        spark, [(1, 0), (1, 0), (2, -1), (None, 0), (3, None)], CODES_SCHEMA
    )
    queries_df = table(spark, [(7, 0), (7, 0), (None, 0), (8, None)], CODES_SCHEMA)
    clashing_columns = dict.fromkeys(("distance", "query", "cell", "part"), F.lit("x"))
    results = nearest_codes(
        codes_df.withColumns(clashing_columns),
        queries_df.withColumns(clashing_columns),
        5,
    )
    assert_rows(results, [(7, 1, 1, 0), (7, 2, 2, 64)])


@pytest.mark.parametrize("rows, queries", [([], [(1, 1)]), ([(1, 1)], [])])
def test_empty_codes_or_queries_return_no_rows(spark, rows, queries):
    assert (
        nearest_codes(
            table(spark, rows, CODES_SCHEMA), table(spark, queries, CODES_SCHEMA), 3
        ).collect()
        == []
    )


def test_sign_code_handles_edge_case_vectors(spark):
    cases = [
        ([1.0, -1.0, 0.0, None, math.nan, math.inf], 0b100001),
        ([], 0),
        (None, None),
    ]
    cases += [([1.0] * 64, -1), ([1.0, -1.0] + [0.0] * 62 + [-2.0, 2.0], 0b10)]
    vectors = table(spark, cases, "vector array<float>, expected long")
    assert vectors.filter(
        ~sign_code(F.col("vector")).eqNullSafe(F.col("expected"))
    ).isEmpty()
