"""The corpus tables, each read from ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hoopline.sources.tables import input_path

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id string, text string",
    "embeddings": "vec_id long, embedding array<float>",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table and cast it to its ``CORPUS_TABLES`` schema. Extra columns are unchanged."""
    df = spark.read.parquet(input_path(data_dir, name))
    fields = [
        field
        for field in StructType.fromDDL(CORPUS_TABLES[name])
        if field.name in df.columns
    ]
    return df.withColumns(
        {field.name: df[field.name].cast(field.dataType) for field in fields}
    )
