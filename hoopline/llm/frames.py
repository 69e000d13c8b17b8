"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopline.llm.ragged import chunk_slices
from hoopline.operators.joins import broadcast_if_small, skew_safe_join
from hoopline.sources.scratch import new_scratch_path
from hoopline.sources.tables import read_table

Kernel = Callable[..., Mapping[str, np.ndarray | pa.Array | list]]

DOCUMENT_KEY = ("id", "variant")

_CHUNK_BYTES = 1 << 20
_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> list[Column]:
    """Return two non-null longs that identify and order documents despite null or duplicate ids.

    Rows with the same id and text are one document. Different texts with the same id are
    distinguished by their hash, and null ids sort last.
    """
    non_null_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return [
        non_null_id.alias("id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("variant"),
    ]


def valid_text() -> Column:
    """Return ``text`` with invalid UTF-8 bytes replaced by U+FFFD, so Python can decode it."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into chunks of about 1 MB of whole texts to bound a kernel's array sizes."""
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, _CHUNK_BYTES
    )


def apply_text_kernel(kernel: Kernel, schema: str, *extra_cols: Column) -> Column:
    """Apply ``kernel`` to ``text`` and any ``extra_cols`` as an Arrow UDF that returns a struct.

    Only these columns are sent to Python. The kernel returns one array per field of ``schema``.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def compute(*columns: pa.Array) -> pa.Array:
        results = [
            kernel(*[c[chunk] for c in columns]) for chunk in text_chunks(columns[0])
        ]
        batches = [
            pa.RecordBatch.from_pydict(result, arrow_schema) for result in results
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Unless marked nondeterministic, the UDF is inlined into filters on its result and runs twice.
    kernel_udf = F.arrow_udf(compute, return_type).asNondeterministic()
    return kernel_udf(valid_text(), *extra_cols)


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as compressed Parquet, by default to shared scratch storage, and read it back.

    The table survives executor loss, so Spark is told to delete the step's shuffle files right away.
    Otherwise shuffle files from all steps would accumulate and fill the executors' disks.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "step")
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    return read_table(spark, path, df.schema)


def find_skewed_keys(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the keys with over ``max_rows`` rows and their salt bucket counts (``n_parts``)."""
    n_parts = F.ceil(F.count("*") / max_rows).cast("int").alias("n_parts")
    return broadcast_if_small(
        df.groupBy(*keys).agg(n_parts).where(F.col("n_parts") > 1)
    )


def salt_skewed_keys(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Hash each key's distinct rows into ``n_parts`` salt buckets of about ``max_rows`` or fewer."""
    with_part_counts = skew_safe_join(
        df, find_skewed_keys(df, keys, max_rows), keys
    ).fillna({"n_parts": 1})
    return with_part_counts.withColumn(
        "part", F.pmod(F.xxhash64(*df.columns), "n_parts").cast("int")
    )
