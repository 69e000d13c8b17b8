"""Test SimHash fingerprints and near-duplicate clusters against a brute-force reference."""

import random
import re

import numpy as np
import pytest
import xxhash

from hoopline.llm import simhash
from hoopline.llm.jobs import near_duplicates
from tests.builders import changed_settings
from tests.comparison import assert_rows, final_plan
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    random_text,
    read_rows,
    table,
    with_clashing_columns,
)

LONG_TEXT = random_text(1, 60_000)
EDGE_CASE_ROWS = [
    (9, None),
    (8, ""),
    (10, " \t\n"),
    (None, "Two WORDS"),
    (5, "two\x0bwords "),
]
EDGE_CASE_ROWS += [
    (None, "alone"),
    (6, "É"),
    (6, "é"),
    (4, LONG_TEXT),
    (4, LONG_TEXT),
    (3, LONG_TEXT + " more"),
]


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], "u8"
    )
    return sum(
        int(2 * (hashes >> bit & 1).sum() > len(hashes)) << bit for bit in range(64)
    )


def reference_clusters(
    fingerprints: list[int], max_distance: int
) -> dict[int, frozenset]:
    clusters = {value: frozenset([value]) for value in fingerprints}
    for a in fingerprints:
        for b in fingerprints:
            if ((a ^ b) % 2**64).bit_count() <= max_distance and b not in clusters[a]:
                clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return clusters


def test_near_duplicates_match_brute_force(spark, medium_data):
    documents = read_rows(medium_data, "documents")
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"]) for row in documents
    }
    clusters = reference_clusters(list(fingerprints.values()), 4)
    min_doc_ids = {
        clusters[value]: doc_id
        for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids[clusters[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert any(len(cluster) > 1 for cluster in clusters.values())
    assert_rows(near_duplicates(spark, medium_data), expected)


@pytest.mark.parametrize("max_distance", [1, 4, 7])
def test_components_match_brute_force_with_skewed_blocks_and_long_chains(
    spark, max_distance
):
    rng = random.Random(max_distance)
    values = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(300):
        byte_indices = rng.sample(range(8), rng.randint(max_distance, max_distance + 1))
        values.append(
            rng.choice(values)
            ^ sum(1 << 8 * i + rng.randrange(8) for i in byte_indices)
        )
    values = [value - 2**63 for value in values]
    fingerprints = table(
        spark, [(value,) for value in values + values[:50]], "fingerprint long"
    )
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        components = simhash.fingerprint_components(
            fingerprints, max_distance, tile_rows=8
        ).toPandas()
    clusters = set(components.groupby("component").fingerprint.agg(frozenset))
    assert clusters == set(reference_clusters(values, max_distance).values())


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    cluster = list(range(2**12))
    near_match = 0b1111 << 56 | 77
    non_match = 0b11111 << 40
    fingerprints = table(
        spark,
        [(value,) for value in (*cluster, near_match, non_match)],
        "fingerprint long",
    )
    remaining_tiles = simhash._remaining_tiles
    row_counts = []

    def record_row_counts(members, tile_rows):
        tiles = remaining_tiles(members, tile_rows)
        row_counts.extend([members.count(), tiles.count()])
        return tiles

    monkeypatch.setattr(simhash, "_remaining_tiles", record_row_counts)
    components = simhash.fingerprint_components(fingerprints, tile_rows=16).toPandas()
    clusters = set(components.groupby("component").fingerprint.agg(frozenset))
    assert clusters == {frozenset([*cluster, near_match]), frozenset([non_match])}
    assert len(cluster) < row_counts[1] < 1.5 * row_counts[0]


def test_clustering_handles_edge_case_rows(spark):
    actual = simhash.near_duplicate_clusters(
        with_clashing_columns(table(spark, EDGE_CASE_ROWS), "fingerprint")
    )
    min_doc_ids = [8, 8, 8, 5, 5, None, 6, 6, 3, 3, 3]
    expected = [
        (doc_id, (reference_fingerprint(text) + 2**63) % 2**64 - 2**63, min_doc_id)
        for (doc_id, text), min_doc_id in zip(EDGE_CASE_ROWS, min_doc_ids, strict=True)
    ]
    assert_rows(actual, expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = with_clashing_columns(table(spark, EDGE_CASE_ROWS + EDGE_CASE_ROWS[-1:]))
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert final_plan(deduplicated).count("Exchange hashpartitioning(id_") == 2
    assert_clashing_columns_preserved(rows := deduplicated.collect())
    expected = {
        (8, ""),
        (5, "two\x0bwords "),
        (None, "alone"),
        (6, "É"),
        (6, "é"),
        EDGE_CASE_ROWS[-1],
    }
    assert len(rows) == 6 and {row[:2] for row in rows} == expected


def test_empty_input_produces_no_clusters(spark):
    assert simhash.near_duplicate_clusters(table(spark, [])).collect() == []
