"""An append-only archive of roster batches with differing schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.schemas import INT, TEXT, TIMESTAMP, schema_of
from hoopline.sources.tables import read_table

ARCHIVE_SCHEMA = schema_of(
    batch=TEXT,
    site=TEXT,
    team=TEXT,
    playoff=INT,
    name=TEXT,
    link=TEXT,
    pos=TEXT,
    is_eastern=INT,
    scraped_at=TIMESTAMP,
    number=TEXT,
)


def append_batch(df: DataFrame, path: str, batch_name: str) -> None:
    """Write a batch to its own partition with only its own columns, leaving other batches intact.

    An existing batch with the same name is overwritten, so appends are idempotent.
    """
    if unknown_cols := sorted(set(df.columns) - set(ARCHIVE_SCHEMA.names)):
        raise ValueError(f"the roster archive has no columns {unknown_cols}")
    batch_df = df.withColumn("batch", F.lit(batch_name))
    writer = batch_df.write.partitionBy("batch").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all batches, matching columns by name and filling missing columns with null."""
    return read_table(spark, path, ARCHIVE_SCHEMA).select(*ARCHIVE_SCHEMA.names)
