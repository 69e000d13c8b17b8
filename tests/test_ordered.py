"""Tests for distributed window operators against native windows and loops, with hot and null keys."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hoopline.operators import ordered
from hoopline.schemas import LONG, TEXT, schema_of
from hoopline.sources.tables import create_local_df
from tests.comparison import assert_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def records():
    rng = random.Random(1)
    key_pool = ["hot"] * 6 + ["steady"] * 4 + [None] * 3 + list("abc")
    keys = [rng.choice(key_pool) for _ in range(600)]
    values = [
        7 if key == "steady" else rng.choice([1, 1, 1, 1, -2, None]) for key in keys
    ]
    return list(zip(keys, range(600), values))


@pytest.fixture
def table(spark, records):
    return create_local_df(
        spark, records[::-1], schema_of(key=TEXT, time=LONG, value=LONG)
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_match_native_window(table, keys):
    order = [F.desc_nulls_last("value"), F.asc("time")]
    total = F.sum(F.coalesce("value", F.lit(0)))
    window = Window.partitionBy(*keys)
    expected = table.select("*", total.over(window.orderBy(*order)), total.over(window))
    assert_rows(
        ordered.running_totals(table, {"sum": F.col("value")}, order, keys), expected
    )


def test_row_number_distributes_hot_key_across_partitions(table):
    numbered = ordered.with_row_number(table, "n", ["time"], ["key"])
    native_row_number = F.row_number().over(Window.partitionBy("key").orderBy("time"))
    assert_rows(numbered, table.withColumn("n", native_row_number))
    rows = numbered.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows if row.key == "hot"}) > 1


def test_tied_rows_share_a_rank(table):
    native_rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    assert_rows(
        ordered.with_rank(table, "n", {"value": True}, ["key"]),
        table.select("*", native_rank),
    )


def test_lag_crosses_partition_boundaries(table):
    native_lag = F.lag("value").over(Window.partitionBy("key").orderBy("time"))
    actual = ordered.with_lag(table, "value", "before", ["time"], ["key"])
    assert_rows(actual, table.select("*", native_lag))


def test_consecutive_runs_are_merged_across_partitions(table, records):
    expected = []
    for key in {record[0] for record in records}:
        key_records = [record for record in records if record[0] == key]
        for run_number, (value, run) in enumerate(
            groupby(key_records, lambda record: record[2]), start=1
        ):
            times = [time for _, time, _ in run]
            expected.append((key, run_number, value, len(times), times[0], times[-1]))
    runs = ordered.collapse_consecutive_runs(table, ["value"], ["time"], ["key"])
    columns = [
        "key",
        "run",
        "value",
        "n_rows",
        "first.time AS first",
        "last.time AS last",
    ]
    assert_rows(runs.selectExpr(*columns), expected)
