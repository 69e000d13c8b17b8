"""Distributed k-nearest-neighbour search without an all-pairs comparison.

Identical points are deduplicated into one *spot*. Space is partitioned into *cells* with a bounded
number of spots, using a k-d tree with one table per level. Each spot's own cell is searched first
to get a search radius, then every other cell within range. The number of cells searched is unbounded.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.operators import cell_geometry as geometry
from hoopline.operators.joins import broadcast_if_small, skew_safe_join
from hoopline.operators.selection import top_k_per_group
from hoopline.sources.scratch import materialize

CELL_SIZE = 6000

_SAMPLES_PER_CHILD_CELL = 256
_MAX_SAMPLE_SIZE = 16_384
_SPLITS_SCHEMA = "cell long, cuts binary"
_CANDIDATES_SCHEMA = (
    "spot long, point binary, distance array<double>, neighbour_id array<long>"
)


def _assign_root_cell(spots: DataFrame, reach: Column) -> DataFrame:
    root = F.lit(0).cast("long")
    return spots.withColumns({"reach": reach, "cell": root, "closest": F.col("point")})


def _descend(spots: DataFrame, level: DataFrame) -> DataFrame:
    """Assign each spot to its child cell and replicate it to all other cells within ``reach``."""
    with_splits = skew_safe_join(spots, level, ["cell"])
    return with_splits.mapInArrow(geometry.enter_parts, spots.schema.toNullable())


def _partition_into_cells(
    spots: DataFrame, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the spots with their assigned ``cell``, and the splits at each tree level.

    Each iteration splits the cells that exceed ``cell_size`` at the medians of sampled spots.
    """
    spots = materialize(_assign_root_cell(spots, reach=F.lit(0.0)))
    levels = []
    sample_size = F.least(
        F.col("n") / cell_size * _SAMPLES_PER_CHILD_CELL, F.lit(_MAX_SAMPLE_SIZE)
    )
    while True:
        cell_counts = spots.groupBy("cell").agg(F.count("*").alias("n"))
        oversized_cells = broadcast_if_small(cell_counts.filter(F.col("n") > cell_size))
        if oversized_cells.isEmpty():
            return spots.drop("reach", "closest"), levels
        is_sampled = (
            F.pmod(F.xxhash64("spot", F.lit(len(levels))), F.col("n")) < sample_size
        )
        splits = (
            skew_safe_join(spots, oversized_cells, ["cell"], "inner")
            .filter(is_sampled)
            .select("cell", "n", "point")
            .groupBy("cell")
            .applyInArrow(
                lambda sample: geometry.choose_splits(sample, cell_size), _SPLITS_SCHEMA
            )
        )
        levels.append(broadcast_if_small(splits))
        spots = materialize(_descend(spots, levels[-1]))


def _repartition_for_search(df: DataFrame, key: str) -> DataFrame:
    """Fix the partition count so Spark does not coalesce small but CPU-heavy search partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def _find_candidates(
    spots: DataFrame, levels: list[DataFrame], k: int, slack: float
) -> DataFrame:
    """Return each spot's ``k`` nearest IDs in its own cell and in each other cell within range."""
    local_candidates = materialize(
        _repartition_for_search(spots, "cell")
        .groupBy("cell")
        .applyInArrow(
            lambda members: geometry.search_nearest(members, members, k),
            _CANDIDATES_SCHEMA,
        )
    )
    radius = F.when(F.size("distance") == k, F.array_max("distance")).otherwise(
        math.inf
    )
    queries = local_candidates.select("spot", "point", radius.alias("radius"))
    queries = _assign_root_cell(queries, reach=F.col("radius") / slack)
    # Shuffle between levels; otherwise every task would run one Python worker per level.
    for depth, level in enumerate(levels):
        queries = _descend(
            _repartition_for_search(queries, "spot") if depth else queries, level
        )
    cross_cell_queries = queries.filter(F.col("closest") != F.col("point")).drop(
        "reach", "closest"
    )
    cross_cell_candidates = (
        _repartition_for_search(
            spots.unionByName(cross_cell_queries, allowMissingColumns=True), "cell"
        )
        .sortWithinPartitions("cell", F.col("radius").isNotNull())
        .mapInArrow(
            lambda batches: geometry.search_cells(batches, k), _CANDIDATES_SCHEMA
        )
    )
    return local_candidates.union(cross_cell_candidates).select(
        "spot", F.inline(F.arrays_zip("distance", "neighbour_id"))
    )


def nearest_neighbours(
    points: DataFrame, k: int, slack: float = 1.0, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each (``id``, ``point``) row, excluding itself.

    Returns ``id``, ``place``, ``neighbour_id`` and ``distance``. ``slack`` is the approximation
    factor: each neighbour is at most ``slack`` times as far as the true neighbour of the same rank.
    A value of 1 gives an exact search; larger values search fewer cells.
    """
    points = materialize(
        points.mapInArrow(
            lambda batches: map(geometry.pack, batches), "id long, point binary"
        )
    )
    # Keeping k + 1 IDs per spot is enough to give any duplicate k neighbours at distance 0.
    spots = (
        top_k_per_group(points, ["point"], ["id"], k + 1)
        .groupBy("point")
        .agg(F.min("id").alias("spot"), F.collect_list("id").alias("ids"))
    )
    spots, levels = _partition_into_cells(spots, cell_size)

    sort_cols = ["distance", "neighbour_id"]
    nearest = (
        top_k_per_group(
            _find_candidates(spots, levels, k + 1, slack), ["spot"], sort_cols, k + 1
        )
        .groupBy("spot")
        .agg(F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("nearest"))
    )
    id_to_spot = skew_safe_join(
        points, spots.select("point", "spot"), ["point"], "inner"
    ).drop("point")
    neighbours = F.filter(
        "nearest", lambda candidate: candidate["neighbour_id"] != F.col("id")
    )
    return (
        skew_safe_join(id_to_spot, nearest, ["spot"], "inner")
        .select("id", F.posexplode(F.slice(neighbours, 1, k)))
        .select(
            "id", (F.col("pos") + 1).alias("place"), "col.neighbour_id", "col.distance"
        )
    )
