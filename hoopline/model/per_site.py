"""Train one playoff model per league, fitting all models together with aggregations keyed by site.

Every league goes through the same stages: train/test split, covariances for scaling and PCA,
quantile binning, and one histogram pass per tree level. Each league is partitioned into *blocks*
of bounded size. Each stage aggregates per block, merges the partial aggregates by site, and
replicates the result to the blocks. As a result, no task has to hold all of a large league's
entries, and the number of stages is independent of the number of leagues.
"""

from collections.abc import Callable
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.model import site_blocks as blocks
from hoopline.model.features import BASE_FEATURES, label, position
from hoopline.model.settings import MAX_BINS, MAX_DEPTH, ModelSettings
from hoopline.model.split import draw
from hoopline.operators.ordered import running_totals
from hoopline.schemas import DOUBLE, LONG, TEXT, WIDE_STATS, schema_of
from hoopline.sources.scratch import materialize
from hoopline.sources.tables import create_local_df

MIN_TRAINING_ROWS = 11
BLOCK_SIZE = 16_384

_SITE_SCHEMA = "site string, n_blocks long"
_ENTRY_COLUMNS = ("site", "n_blocks", "block", "label", "pos", "is_train")
_ENTRY_SCHEMA = f"{_SITE_SCHEMA}, block long, label int, pos long, is_train boolean"
_MOMENTS_SCHEMA = f"{_SITE_SCHEMA}, block long, size long, mean binary, scatter binary"
_VALUE_COUNTS_SCHEMA = (
    f"{_SITE_SCHEMA}, feature long, range long, below long, size long,"
    " values array<double>, counts array<long>"
)
_BIN_EDGES_SCHEMA = (
    f"{_SITE_SCHEMA}, feature long, ends array<double>, lowest array<double>"
)
_HISTOGRAM_SCHEMA = (
    f"{_SITE_SCHEMA}, n_features long, positions binary, cells binary, counts binary"
)
_SPLITS_SCHEMA = schema_of(site=TEXT, n_blocks=LONG, node=LONG, feature=LONG, bin=LONG)
_LEAVES_SCHEMA = "site string, label int, is_train boolean, node long"


def _apply_per_site(df: DataFrame, func: Callable, schema, *keys: str) -> DataFrame:
    """Group ``df`` by site and ``keys``, and apply ``func`` to each group."""
    return df.groupBy("site", *keys).applyInArrow(lambda group: func(group), schema)


def _apply_per_block(
    df: DataFrame, params_df: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to each block of ``df``, cogrouped with its site's rows of ``params_df``."""
    replicated_df = params_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    cogrouped = df.groupBy("site", "block").cogroup(
        replicated_df.groupBy("site", "block")
    )
    return cogrouped.applyInArrow(
        lambda block, site_params: func(block, site_params), schema
    )


def _assign_splits_and_blocks(
    entries: DataFrame, settings: ModelSettings, block_size: int
) -> DataFrame:
    """Select the model inputs and assign ``is_train`` and ``block`` within each site.

    Entries are assigned to blocks round-robin, so each block is a uniform sample of its site.
    """
    inputs_df = entries.select(
        "site",
        "entry_id",
        (draw(settings.seed) if settings.shuffle else F.col("name")).alias("order"),
        label().alias("label"),
        F.xxhash64(position()).alias("pos"),
        *BASE_FEATURES,
        *WIDE_STATS,
    )
    sort_keys = [F.asc_nulls_last("order"), "entry_id"]
    numbered_df = running_totals(inputs_df, {"place": F.lit(1)}, sort_keys, ["site"])
    row_number = F.col("place")
    n_entries = F.col("place_overall")
    n_test = F.ceil(n_entries * Decimal(str(settings.test_share)))
    n_blocks = F.ceil(n_entries / block_size)
    assignment_cols = {
        "is_train": (
            row_number > n_test
            if settings.shuffle
            else row_number <= n_entries - n_test
        ),
        "has_model": n_entries - n_test >= MIN_TRAINING_ROWS,
        "n_blocks": n_blocks,
        "block": row_number % n_blocks,
    }
    return numbered_df.withColumns(assignment_cols).drop(
        "entry_id", "order", "place_overall"
    )


def _with_feature_values(df: DataFrame, n_components: int) -> DataFrame:
    """Replace the numeric columns with ``values``: base features and per-site PCA components."""

    def to_double_array(names: tuple[str, ...]) -> Column:
        return F.array(*[F.col(name).cast(DOUBLE) for name in names])

    base = to_double_array(BASE_FEATURES).alias("base")
    stats = to_double_array(WIDE_STATS).alias("stats")
    train_df = df.filter("is_train").select("site", "n_blocks", "block", "place", stats)
    moments_df = _apply_per_site(train_df, blocks.moments, _MOMENTS_SCHEMA, "block")
    fit_pca = partial(blocks.axes, n_components=n_components)
    axes_df = materialize(
        _apply_per_site(moments_df, fit_pca, f"{_SITE_SCHEMA}, weights binary")
    )
    df = df.select(*_ENTRY_COLUMNS, base, stats)
    return _apply_per_block(
        df, axes_df, blocks.project, f"{_ENTRY_SCHEMA}, values binary"
    )


def _with_bins(df: DataFrame) -> DataFrame:
    """Replace ``values`` with ``bins``, using exact quantiles of the training rows as edges.

    Each site's values are range-partitioned into roughly block-sized ranges for counting. The
    boundaries come from the first block; they only balance the load and do not affect the quantiles.
    """
    sample_df = df.filter("block = 0 AND n_blocks > 1")
    boundaries_df = materialize(
        _apply_per_site(
            sample_df, blocks.range_starts, f"{_SITE_SCHEMA}, values binary"
        )
    )
    counts_df = _apply_per_block(
        df, boundaries_df, blocks.value_counts, _VALUE_COUNTS_SCHEMA
    )
    upper_edges, lowest_values = (
        F.flatten(F.collect_list(name)) for name in ("ends", "lowest")
    )
    edges_df = materialize(
        _apply_per_site(counts_df, blocks.bin_ends, _BIN_EDGES_SCHEMA, "range")
        .groupBy("site", "n_blocks", "feature")
        .agg(
            F.when(F.size(lowest_values) <= MAX_BINS, lowest_values)
            .otherwise(upper_edges)
            .alias("edges")
        )
    )
    return _apply_per_block(
        df, edges_df, blocks.assign_bins, f"{_ENTRY_SCHEMA}, bins binary"
    )


def _with_leaf_nodes(df: DataFrame) -> DataFrame:
    """Grow all trees level by level and return each entry's leaf ``node``."""
    splits_df = create_local_df(df.sparkSession, [], _SPLITS_SCHEMA)
    for depth in range(MAX_DEPTH):
        histograms_df = _apply_per_block(
            df, splits_df, partial(blocks.histogram, depth=depth), _HISTOGRAM_SCHEMA
        )
        level_splits_df = _apply_per_site(
            histograms_df, partial(blocks.best_splits, depth=depth), _SPLITS_SCHEMA
        )
        splits_df = splits_df.union(materialize(level_splits_df))
    return _apply_per_block(df, splits_df, blocks.assign_leaves, _LEAVES_SCHEMA)


def evaluate_per_site(
    entries: DataFrame, settings: ModelSettings, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each site's split sizes and test accuracy (null if it has too few training rows)."""
    df = materialize(_assign_splits_and_blocks(entries, settings, block_size))
    features_df = materialize(
        _with_feature_values(df.filter("has_model"), settings.n_components)
    )
    modelled_df = _with_leaf_nodes(materialize(_with_bins(features_df)))
    unmodelled_df = df.filter("NOT has_model").select("site", "label", "is_train")
    df = modelled_df.unionByName(unmodelled_df, allowMissingColumns=True)
    is_train = F.col("is_train")
    is_positive = F.col("label") == 1
    leaf_counts_df = df.groupBy("site", "node").agg(
        F.count_if(is_train).alias("n_train"),
        F.count_if(~is_train).alias("n_test"),
        F.count_if(~is_train & is_positive).alias("n_positive"),
        (2 * F.count_if(is_train & is_positive) > F.count_if(is_train)).alias(
            "says_yes"
        ),
    )
    n_correct = F.sum(F.expr("IF(says_yes, n_positive, n_test - n_positive)"))
    site_counts_df = leaf_counts_df.groupBy("site").agg(
        *[F.sum(name).alias(name) for name in ("n_train", "n_test", "n_positive")],
        F.when(F.sum("n_train") >= MIN_TRAINING_ROWS, n_correct).alias("n_correct"),
    )
    return site_counts_df.withColumn("accuracy", F.col("n_correct") / F.col("n_test"))
