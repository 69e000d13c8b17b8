"""Deterministic train/test splits with exact sizes.

Only the cutoff entry is looked up. Each row is then assigned by comparing it with that cutoff,
which avoids sorting or joining the wide table.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hoopline.model.settings import ModelSettings
from hoopline.operators.ordered import with_row_number

TRAIN = "train"
TEST = "test"

_DIGITS_PER_PASS = 3
_MAX_ROWS_TO_SORT = 100_000


def draw(seed: int) -> Column:
    """Return a deterministic hash of the seed and entry id. The lowest hashes form the test set."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("entry_id").cast("string")))


def _find_test_cutoff(entries: DataFrame, settings: ModelSettings) -> Row | None:
    """Return the last test entry in hash order, or None if there are no entries.

    Each pass counts hashes in 4,096 prefix buckets, narrowing the candidates until few remain to sort.
    """
    hashes_df = entries.select(draw(settings.seed).alias("draw"), "entry_id")
    prefix, rank = "", None
    while True:
        prefix_col = F.substring("draw", 1, len(prefix) + _DIGITS_PER_PASS)
        counts = sorted(hashes_df.groupBy(prefix_col).count().collect())
        if not counts:
            return None
        rank = rank or settings.held_out_size(sum(size for _, size in counts))
        for prefix, size in counts:
            if rank <= size:
                hashes_df = hashes_df.filter(F.col("draw").startswith(prefix))
                break
            rank -= size
        if size <= _MAX_ROWS_TO_SORT:
            return hashes_df.orderBy("draw", "entry_id").offset(rank - 1).first()


def _is_test_by_draw(entries: DataFrame, settings: ModelSettings) -> Column:
    cutoff = _find_test_cutoff(entries, settings)
    if cutoff is None:
        return F.lit(False)
    entry_hash = draw(settings.seed)
    return (entry_hash < cutoff.draw) | (
        (entry_hash == cutoff.draw) & (F.col("entry_id") <= cutoff.entry_id)
    )


def _is_test_by_name(entries: DataFrame, settings: ModelSettings) -> Column:
    cutoff = part(split_by_name(entries, settings), TEST).orderBy("place").first()
    if cutoff is None:
        return F.lit(False)
    name = F.col("name")
    is_after_cutoff = (
        F.lit(False) if cutoff.name is None else name.isNull() | (name > cutoff.name)
    )
    return is_after_cutoff | (
        name.eqNullSafe(cutoff.name) & (F.col("entry_id") >= cutoff.entry_id)
    )


def _split_name(is_test: Column) -> Column:
    return F.when(is_test, TEST).otherwise(TRAIN)


def split_by_name(entries: DataFrame, settings: ModelSettings) -> DataFrame:
    """Number entries by name (nulls last) as ``place``; the last rows form the test ``split``."""
    n_entries = entries.count()
    n_train = n_entries - settings.held_out_size(n_entries)
    sort_keys = [F.asc_nulls_last("name"), F.asc("entry_id")]
    numbered_df = with_row_number(
        entries.select("entry_id", "name"), "place", sort_keys
    )
    return numbered_df.withColumn("split", _split_name(F.col("place") > n_train))


def with_split(entries: DataFrame, settings: ModelSettings) -> DataFrame:
    """Add a ``split`` column containing ``train`` or ``test``."""
    build_test_predicate = _is_test_by_draw if settings.shuffle else _is_test_by_name
    return entries.withColumn(
        "split", _split_name(build_test_predicate(entries, settings))
    )


def part(entries: DataFrame, split: str) -> DataFrame:
    """Filter entries to the given split."""
    return entries.filter(F.col("split") == split)
