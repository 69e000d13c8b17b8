"""Deterministic shuffling into equal-sized shards, using only built-in Spark expressions.

Rows are indexed, and a keyed Feistel network with cycle walking (Black and Rogaway, 2002) permutes
the indices. Shard and slot are derived from the permuted index by division, so the mapping between
row index and location can be computed in either direction from just the row count and the seed.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopline.llm.frames import store, unique_column_name
from hoopline.sources.tables import read_table

_ROUNDS = 8
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def _feistel(index: Column, radix: int, seed: int, backwards: bool) -> Column:
    """Permute the integers below ``radix`` squared, treating each as two base-``radix`` digits."""

    def pack_digits(high: Column, low: Column) -> Column:
        return F.struct(high.alias("high"), low.alias("low"))

    def apply_round(pair: Column, round_number: Column) -> Column:
        round_input = pair["high" if backwards else "low"]
        round_hash = F.pmod(
            F.xxhash64(F.lit(seed).cast("long"), round_number, round_input), radix
        )
        if backwards:
            return pack_digits(F.pmod(pair["low"] - round_hash, radix), round_input)
        return pack_digits(round_input, F.pmod(pair["high"] + round_hash, radix))

    rounds = F.lit(sorted(range(_ROUNDS), reverse=backwards))
    initial = pack_digits(_quotient(index, radix), index % radix)
    return F.aggregate(
        rounds, initial, apply_round, lambda pair: pair["high"] * radix + pair["low"]
    )


def _quotient(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def permute(index: Column, n_rows: int, seed: int, backwards: bool = False) -> Column:
    """Apply a pseudo-random permutation of 0 .. ``n_rows`` - 1, or its inverse if ``backwards``.

    The network's domain is ``n_rows`` rounded up to a perfect square. Out-of-range results are
    permuted again until they are in range (cycle walking). No out-of-range value is visited twice,
    so their count bounds both the length of a walk and the number of rows that need one.
    """
    radix = math.isqrt(max(n_rows, 1) - 1) + 1
    walk_steps = F.array_repeat(F.lit(0), radix * radix - n_rows)

    def step(value: Column, _: Column) -> Column:
        return F.when(value < n_rows, value).otherwise(
            _feistel(value, radix, seed, backwards)
        )

    def cycle_walk(value: Column) -> Column:
        return F.when(value < n_rows, value).otherwise(
            F.aggregate(walk_steps, value, step)
        )

    return _let(_feistel(index.cast("long"), radix, seed, backwards), cycle_walk)


def _number_rows(
    df: DataFrame, order_by: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based row index with one shuffle of the data; return the result and row count.

    Rows are range-partitioned, sorted and materialised. Each partition is then offset by the sizes
    of the preceding ones; there is one offset per partition, so they can be broadcast. Duplicate
    rows are interchangeable, so the source partition id may spread them over several ranges.
    """
    hash_col, source_partition_col, partition_col, offset_col = (
        unique_column_name(df, name) for name in ("content", "origin", "part", "before")
    )
    sort_keys = [*order_by, hash_col, source_partition_col]
    stored = store(
        df.withColumn(
            hash_col, F.xxhash64(F.to_json(F.struct("*"), {"timeZone": "UTC"}))
        )
        .withColumn(source_partition_col, F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop(hash_col, source_partition_col)
        .withColumn(index_col, F.monotonically_increasing_id())
    ).withColumn(partition_col, F.shiftright(index_col, _ROW_BITS))
    n_preceding = F.sum("count").over(Window.orderBy(partition_col)) - F.col("count")
    offsets = (
        stored.groupBy(partition_col)
        .count()
        .select(partition_col, n_preceding.alias(offset_col))
    )
    row_index = F.col(offset_col) + F.col(index_col) % (1 << _ROW_BITS)
    indexed = stored.join(F.broadcast(offsets), partition_col).withColumn(
        index_col, row_index
    )
    return indexed.drop(partition_col, offset_col), stored.count()


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 42, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add each row's shuffled ``position``, its ``shard`` and its ``slot`` within that shard.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result depends on
    the data and the seed, not on partitioning. Rows are indexed by ``order_by``, nulls first, with
    ties broken by a hash of the whole row. Duplicate rows get separate slots. All other columns
    pass through unchanged, including null, empty or long texts. Empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    index_col = unique_column_name(df, "number")
    indexed, n_rows = _number_rows(df, order_by, index_col)
    position = F.col("position")
    return (
        indexed.withColumn("position", permute(F.col(index_col), n_rows, seed))
        .withColumn("shard", (position % n_shards).cast("int"))
        .withColumn("slot", _quotient(position, n_shards))
        .drop(index_col)
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory as Parquet and read it back.

    Each shard is a ``shard=<n>`` partition whose rows are sorted by slot when its files are read in
    filename order. Multiple tasks can write to the same shard.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path, compression="zstd")
    return read_table(sharded.sparkSession, path, sharded.schema)
