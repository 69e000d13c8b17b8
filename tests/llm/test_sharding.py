"""Test the Feistel permutation and shard assignment, including edge cases."""

import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hoopline.llm.jobs import shard_documents
from hoopline.llm.sharding import assign_shards, permute
from tests.comparison import assert_rows, final_plan
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    random_text,
    read_rows,
    table,
    with_clashing_columns,
)

EDGE_CASE_ROWS = [
    (None, None),
    (None, "x"),
    (1, ""),
    (1, "other"),
    (2, random_text(0, 100_000)),
]
EDGE_CASE_ROWS += [(3, "copy")] * 20 + [(doc_id, "text") for doc_id in range(10, 44)]


@pytest.mark.parametrize("n_rows", [1, 2, 5, 16, 17, 10_001])
def test_permutation_is_bijective_and_round_trips(spark, n_rows):
    permuted = spark.range(n_rows).withColumn("to", permute(F.col("id"), n_rows, 7))
    rows = permuted.withColumn(
        "back", permute(F.col("to"), n_rows, 7, backwards=True)
    ).collect()
    assert sorted(row.to for row in rows) == list(range(n_rows))
    assert all(row.back == row.id for row in rows)


def test_trillion_row_permutations_are_uncorrelated_with_input_and_across_seeds(spark):
    n_rows = 10**12 + 1
    permuted = spark.range(2000).select(
        "id", *[permute(F.col("id"), n_rows, seed) for seed in (1, 2)]
    )
    pdf = permuted.toDF("id", "first", "second").toPandas()
    assert pdf.max().max() < n_rows and pdf["first"].is_unique
    assert pdf["first"].mean() == pytest.approx(n_rows / 2, rel=0.1)
    assert pdf.corr().abs().to_numpy().sum() < 3.3


def test_shard_assignment_is_independent_of_partitioning(spark, many_partitions):
    assigned = assign_shards(
        with_clashing_columns(table(spark, EDGE_CASE_ROWS), "shard"), 4
    )
    rows = assigned.collect()
    assert_clashing_columns_preserved(rows)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(n, 4) for n in range(59)
    ]
    reordered = with_clashing_columns(
        table(spark, EDGE_CASE_ROWS[::-1]).repartition(3), "shard"
    )
    assert_rows(assign_shards(reordered, 4), assigned)


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(table(spark, []), 8).collect() == []


def test_report_covers_every_document_without_python_udfs(spark, small_data):
    report = shard_documents(spark, small_data)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(small_data, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_rows(report.drop("shard", "slot"), expected)
    assert not any(
        keyword in final_plan(report) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_shard_files_are_sorted_by_slot(spark, small_data, output, many_partitions):
    assert shard_documents(spark, small_data, output, k=3).count() == 200
    for shard, size in enumerate([67, 67, 66]):
        files = sorted(Path(output, "shards", f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(size))
