"""Split the crawl log into archive and quarantine tables, or build a snapshot of current pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.extract.pages import FETCH_ORDER, filter_valid_fetches, is_valid_fetch
from hoopline.functions import markup, urls
from hoopline.operators.joins import broadcast_if_small, skew_safe_join
from hoopline.operators.selection import last_per_key
from hoopline.sources.tables import write_table

_ARCHIVED = "archived"
_IDS_PER_FILE = 20_000
_MAX_SHUFFLED_DUPLICATES = 100


def classify_fetches(fetches: DataFrame) -> DataFrame:
    """Add ``day``, ``kind`` and ``outcome`` (``archived`` or the quarantine reason)."""
    outcome = (
        F.when(~is_valid_fetch(), "failed")
        .when(F.col("kind") == urls.OTHER, "unknown_kind")
        .when(~markup.has_body(F.col("html")), "no_body")
        .otherwise(_ARCHIVED)
    )
    partition_columns = {
        "day": F.to_date("fetched_at"),
        "kind": urls.kind_of(F.col("url")),
    }
    return fetches.withColumns(partition_columns).withColumn("outcome", outcome)


def _deduplicate_hot_fetches(fetches: DataFrame) -> DataFrame:
    """Deduplicate hot ``fetch_id`` keys, using map-side aggregation to limit shuffle skew."""
    key_counts = fetches.groupBy("fetch_id").count()
    hot_keys = broadcast_if_small(
        key_counts.filter(F.col("count") > _MAX_SHUFFLED_DUPLICATES)
    )
    if hot_keys.isEmpty():
        return fetches
    hot_fetches = skew_safe_join(
        fetches, hot_keys, ["fetch_id"], "left_semi"
    ).dropDuplicates(["fetch_id"])
    return skew_safe_join(fetches, hot_keys, ["fetch_id"], "left_anti").unionByName(
        hot_fetches
    )


def _repartition_and_deduplicate(fetches: DataFrame) -> DataFrame:
    """Repartition by output file and drop the remaining duplicates in a single shuffle."""
    partition_keys = ["day", "kind", "_id_range"]
    bucketed = fetches.withColumn("_id_range", F.expr(f"fetch_id div {_IDS_PER_FILE}"))
    return (
        bucketed.repartition(*partition_keys)
        .dropDuplicates([*partition_keys, "fetch_id"])
        .drop("_id_range")
    )


def archive_fetches(
    fetches: DataFrame, archive_path: str, quarantine_path: str
) -> DataFrame:
    """Write deduplicated fetches to the archive or quarantine table and return summary counts.

    Both tables are overwritten, so reruns are idempotent. The archive is partitioned by day and
    kind. High-volume days are split across tasks by fetch id range.
    """
    classified = classify_fetches(_deduplicate_hot_fetches(fetches))
    is_archivable = F.col("outcome") == _ARCHIVED
    pages = _repartition_and_deduplicate(
        classified.filter(is_archivable).drop("outcome")
    )
    archive = write_table(pages, archive_path, ["day", "kind"])
    quarantine = write_table(
        _repartition_and_deduplicate(classified.filter(~is_archivable)), quarantine_path
    )
    return (
        archive.withColumn("outcome", F.lit(_ARCHIVED))
        .unionByName(quarantine)
        .groupBy("day", "kind", "outcome")
        .agg(F.count("*").alias("n_fetches"), F.count_distinct("url").alias("n_urls"))
    )


def build_snapshot(fetches: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for each current page, without fetch metadata.

    Rows are sorted by URL within each partition, so ids are deterministic across task retries.
    """
    versions = filter_valid_fetches(fetches).select("url", *FETCH_ORDER, "html")
    current_pages = last_per_key(versions, ["url"], FETCH_ORDER).sortWithinPartitions(
        "url"
    )
    return current_pages.select(
        F.monotonically_increasing_id().alias("page_id"), "url", "html"
    )
