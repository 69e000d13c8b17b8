"""Read and write pages as individual HTML files, as saved by browsers and simple crawlers.

Each page is stored at ``html/<page_id // 1000>/<page_id>.html``. URLs can be too long for a file
name, or differ only in case, so they are stored in a Parquet ``index`` table next to the files.
Each task opens the files referenced by its index partition, which avoids both listing the folder
and shuffling HTML to join it with its URL.
"""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.schemas import LONG, PAGES_SCHEMA, TEXT, TIMESTAMP, schema_of
from hoopline.sources.files import absolute_path
from hoopline.sources.tables import read_table, write_table

_INDEX_SCHEMA = schema_of(page_id=LONG, url=TEXT)
_FILES_PER_FOLDER = 1000
_FILES_PER_TASK = 5000
_BATCH_BYTES = 8 * 1024 * 1024


def _html_uri(spark: SparkSession, folder: str) -> str:
    root = absolute_path(spark, f"{folder}/html")
    return quote(root.replace("s3a://", "s3://", 1), safe=":/@")


def write_page_files(pages: DataFrame, folder: str) -> DataFrame:
    """Write each page with non-null ``html`` to a UTF-8 file and return the stored index.

    Tasks write each page to a temporary file and rename it once complete, so failed or retried
    tasks are safe.
    """
    uri = _html_uri(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pyarrow.fs.FileSystem.from_uri(uri)
        attempt_id = uuid.uuid4().hex
        created_folders = set()
        for batch in batches:
            for page_id, html in zip(batch["page_id"].to_pylist(), batch["html"]):
                parent = f"{base}/{page_id // _FILES_PER_FOLDER}"
                if parent not in created_folders:
                    fs.create_dir(parent)
                    created_folders.add(parent)
                with fs.open_output_stream(f"{parent}/.{attempt_id}") as file:
                    file.write(html.as_buffer())
                fs.move(f"{parent}/.{attempt_id}", f"{parent}/{page_id}.html")
            yield batch.select(["page_id", "url"])

    html_pages = pages.filter(F.col("html").isNotNull()).select(*PAGES_SCHEMA.names)
    return write_table(
        html_pages.mapInArrow(write_partition, _INDEX_SCHEMA), f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``page_id`` and ``url`` of each page stored in ``folder``."""
    return read_table(spark, f"{folder}/index", _INDEX_SCHEMA)


def open_pages(index: DataFrame, folder: str) -> DataFrame:
    """Load the full, unmodified content of each file in ``index`` into an ``html`` column.

    Empty files yield an empty string. Rows whose file is missing are dropped.
    """
    spark = index.sparkSession
    uri = _html_uri(spark, folder)
    arrow_schema = pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.binary()}
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pyarrow.fs.FileSystem.from_uri(uri)
        pages, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            path = f"{base}/{entry['page_id'] // _FILES_PER_FOLDER}/{entry['page_id']}.html"
            try:
                with fs.open_input_stream(path) as file:
                    html = file.read()
            except FileNotFoundError:
                continue
            pages.append(entry | {"html": html})
            buffered_bytes += len(html)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pages, arrow_schema)
                pages, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pages, arrow_schema)

    num_partitions = max(
        spark.sparkContext.defaultParallelism, index.count() // _FILES_PER_TASK
    )
    partitioned_index = index.select(*_INDEX_SCHEMA.names).repartition(
        num_partitions, "page_id"
    )
    files = partitioned_index.mapInArrow(
        read_partition, "page_id long, url string, html binary"
    )
    return files.withColumn("html", F.col("html").cast(TEXT))


def as_fetches(pages: DataFrame) -> DataFrame:
    """Convert saved pages to the crawl log schema for extraction.

    Each page gets status 200 and a null fetch time. For duplicate URLs, the highest ID is treated
    as the latest.
    """
    return pages.select(
        F.col("page_id").alias("fetch_id"),
        "url",
        F.lit(None).cast(TIMESTAMP).alias("fetched_at"),
        F.lit(200).alias("status"),
        "html",
    )
