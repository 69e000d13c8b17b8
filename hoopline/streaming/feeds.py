"""Streaming sources, and helpers that write their updates to a stored table."""

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hoopline.sources.files import (
    path_exists,
    is_file,
    read_marker,
    size_in_bytes,
    write_marker,
)
from hoopline.sources.keyed_table import KeyedTable
from hoopline.sources.tables import input_path, read_input, read_table

_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

# State grows with the number of keys, so store it on executor disk (RocksDB), not on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a reader for the table it maintains."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finished(self) -> DataFrame:
        """Wait for the query to terminate and return the table."""
        self.query.awaitTermination()
        return self.read()


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    bytes_per_batch: float = math.inf,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``folder``.

    Each micro-batch reads whole files, up to ``bytes_per_batch`` and capped by the cluster's size.
    """
    max_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.option(
        "maxBytesPerTrigger", int(min(bytes_per_batch, max_bytes)) or 1
    )
    return reader.schema(schema).parquet(folder)


def _split_into_landing_folder(
    spark: SparkSession, file: str, schema: StructType, landing_dir: str, n_splits: int
) -> None:
    """Split a file into smaller files in its own landing subfolder, unless already split."""
    folder = f"{landing_dir}/{hashlib.sha256(file.encode()).hexdigest()}"
    size = str(size_in_bytes(spark, file))
    landed_size = read_marker(spark, f"{folder}/_LANDED")
    if not landed_size:
        df = read_table(spark, file, schema)
        writer = df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_splits))
        writer.parquet(folder, "overwrite")
        write_marker(spark, f"{folder}/_LANDED", size)
    elif landed_size != size:
        raise ValueError(
            f"{file} has changed since it was streamed; new rows need new files"
        )


def replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    landing_dir: str,
    n_batches: int,
    files_per_batch: int = 1,
) -> DataFrame:
    """Stream an input table in about ``n_batches`` micro-batches, or more if they are too large.

    A folder is streamed in place. Spark's file source can neither monitor nor split a single file,
    so that is first split under ``landing_dir``. A checkpoint's source cannot change: a stream
    that started from the landing folder ingests all later files through it too.
    """
    input_df = read_input(spark, data_dir, table_name)
    source = input_path(data_dir, table_name)
    schema = input_df.schema
    files = input_df.inputFiles()
    size = size_in_bytes(spark, source)
    if is_file(spark, source) or path_exists(spark, landing_dir):
        for file in files:
            _split_into_landing_folder(
                spark, unquote(file), schema, landing_dir, n_batches * files_per_batch
            )
        source = f"{landing_dir}/*"
        size = size_in_bytes(spark, landing_dir)
        files = read_table(spark, source, schema).inputFiles()
    half_avg_file_size = size / max(2 * len(files), 1)
    return read_folder_stream(
        spark, source, schema, size / n_batches + half_avg_file_size
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a micro-batch and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store settings that the caller has not already set.

    A query copies the session config when it starts, so they can be unset afterwards.
    """
    missing_keys = _STATE_STORE_SETTINGS.keys() - spark.conf.getAll.keys()
    try:
        for key in missing_keys:
            spark.conf.set(key, _STATE_STORE_SETTINGS[key])
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def start(
    writer: DataStreamWriter, folder: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query checkpointed under ``folder``.

    ``trigger_interval`` is a processing-time interval such as ``"1 minute"``. Without one, the
    query processes all available data and stops.
    """
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


def start_update_query(
    updates: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes a streaming aggregate's updated rows to ``process_batch``.

    Each micro-batch is fully cached first. Spark commits a batch's state only as its rows are read,
    and ``process_batch`` may read them twice, or not at all when the batch is replayed.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark fails to plan a write from a cached batch that still carries the state's sort order.
        n_partitions = int(
            batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        with cached(batch_df.coalesce(n_partitions)) as cached_df:
            cached_df.write.save(format="noop", mode="append")
            process_batch(cached_df, batch_id)

    writer = updates.writeStream.outputMode("update").foreachBatch(process_cached_batch)
    with _use_rocksdb_state_store(updates.sparkSession):
        return start(writer, folder, trigger_interval)


def upsert_updates(
    updates: DataFrame, keys: Sequence[str], folder: str, trigger_interval: str | None
) -> LiveTable:
    """Upsert a streaming aggregate with one row per key into a table under ``folder``."""
    table = KeyedTable(updates.sparkSession, f"{folder}/table", updates.schema, keys)
    query = start_update_query(
        updates,
        lambda batch_df, batch_id: table.merge(batch_df, version=batch_id),
        folder,
        trigger_interval,
    )
    return LiveTable(query, table.read)
