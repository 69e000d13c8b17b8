"""Parquet and JSON table I/O. Reads always use an explicit schema."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopline.schemas import INPUT_TABLES


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(schema).parquet(path)


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables listed in ``schemas.INPUT_TABLES``."""
    return read_table(spark, input_path(data_dir, name), INPUT_TABLES[name])


def read_fetches(
    spark: SparkSession, data_dir: str, repartition: bool = True
) -> DataFrame:
    """Read the crawl log for parsing.

    Pages compress so well that a single file split of a few MB can take seconds to parse. If
    ``repartition`` is set and the log has at most half as many partitions as there are cores, it
    is repartitioned across all cores. Larger logs are not shuffled.
    """
    fetches = read_input(spark, data_dir, "site_pages")
    cores = spark.sparkContext.defaultParallelism
    should_repartition = repartition and 2 * fetches.rdd.getNumPartitions() <= cores
    return fetches.repartition(cores) if should_repartition else fetches


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    stored = read_table(df.sparkSession, path, df.schema)
    return stored.select(*df.columns) if partition_by else stored


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with JSON Lines, including null fields, and read it back."""
    df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return df.sparkSession.read.json(path, schema=df.schema, mode="FAILFAST")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model metrics, without running a job."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
