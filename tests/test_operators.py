"""Tests for join, selection and reshape operators on small tables with nulls and duplicates."""

import math

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from hoopline.operators import reshape
from hoopline.operators.joins import broadcast_if_small, flag_membership, skew_safe_join
from hoopline.operators.selection import last_per_key, top_k
from hoopline.schemas import BOOLEAN, DOUBLE, INT, LONG, TEXT, schema_of
from hoopline.sources.tables import create_local_df
from tests.builders import changed_settings
from tests.comparison import assert_rows, final_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def table(spark):
    return lambda rows, **columns: create_local_df(spark, rows, schema_of(**columns))


def test_null_keys_match_only_in_null_safe_join(table):
    df = table([(1,), (None,)], key=INT)
    lookup_df = table([(1, "one"), (None, "none")], key=LONG, name=TEXT)
    assert_rows(skew_safe_join(df, lookup_df, ["key"]), [(1, "one"), (None, None)])
    assert_rows(
        skew_safe_join(df, lookup_df, ["key"], null_safe=True),
        [(1, "one"), (None, "none")],
    )


def test_flag_membership_ignores_duplicate_members(table):
    df = table([("a",), ("A",), (None,)], key=TEXT)
    members_df = table([("a",)] * 3, key=TEXT)
    assert_rows(
        flag_membership(df, members_df, ["key"], "in"), [("a", 1), ("A", 0), (None, 0)]
    )


def test_skew_safe_join_splits_skewed_partition_unlike_plain_join(spark):
    df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 500)")
    )
    key_counts = df.groupBy("key").count()
    skew_conf = NO_BROADCAST_CONF | {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }

    def uses_skew_join(joined) -> bool:
        return "skew=true" in final_plan(
            joined.groupBy("key").agg(F.expr("sum(id + count)"))
        )

    with changed_settings(spark, skew_conf):
        assert uses_skew_join(skew_safe_join(df, key_counts, ["key"]))
        assert not uses_skew_join(df.join(key_counts, "key", "left"))


@pytest.mark.parametrize(("max_bytes", "broadcast"), [(10_000, True), (100, False)])
def test_table_is_broadcast_only_within_size_threshold(spark, max_bytes, broadcast):
    with changed_settings(spark, NO_BROADCAST_CONF):
        joined = skew_safe_join(
            spark.range(1000), broadcast_if_small(spark.range(50), max_bytes), ["id"]
        )
        assert ("BroadcastHashJoin" in final_plan(joined)) == broadcast


def test_last_per_key_returns_entire_row_including_nulls(table):
    df = table(
        [("a", 1, "x"), ("a", 2, None), ("b", None, "y")], key=TEXT, at=LONG, value=TEXT
    )
    latest = last_per_key(df, ["key"], ["at"], first=F.min("at"))
    assert_rows(latest, [("a", 2, None, 1), ("b", None, "y", None)])


def test_top_k_returns_rows_in_rank_order(spark):
    assert top_k(spark.range(0, 99, 1, 4), [F.desc("id")], 2).collect() == [
        (1, 98),
        (2, 97),
    ]


def test_fill_with_zero_is_idempotent(table):
    rows = [
        (None, math.nan, None, None),
        (3, -math.inf, "", True),
        (-1, 1.5, " ", False),
    ]
    filled = reshape.fill_with_zero(
        table(rows, n=LONG, x=DOUBLE, s=TEXT, b=BOOLEAN), "filled"
    )
    assert_rows(filled, [(0, 0.0, "0", False, 4), (3, 0.0, "", True, 1), (*rows[2], 0)])
    assert reshape.fill_with_zero(filled, "again").filter("again > 0").isEmpty()


def test_union_matches_columns_by_name(table):
    left_df = table([(1, "x")] * 2, a=INT, b=TEXT)
    right_df = table([("y", 2.0)], b=TEXT, c=DOUBLE)
    assert_rows(
        reshape.union_by_name(left_df, right_df),
        [(1, "x", None)] * 2 + [(None, "y", 2.0)],
    )


def test_conform_schema_raises_on_cast_overflow(table):
    target_schema = schema_of(b=DOUBLE, a=INT)
    assert_rows(
        reshape.conform_schema(table([(1, 2)], a=LONG, b=LONG), target_schema),
        [(2.0, 1)],
    )
    with pytest.raises(ArithmeticException):
        reshape.conform_schema(
            table([(3_000_000_000, 2)], a=LONG, b=LONG), target_schema
        ).collect()


def test_rows_are_repeated_across_chunks(table):
    counts = [("none", 0), ("one", 1), ("even", 6), ("odd", 7)]
    repeated = reshape.repeat_rows(
        table(counts, key=TEXT, times=LONG), "times", chunk=3
    )
    assert_rows(repeated.groupBy("key").count(), counts[1:])
