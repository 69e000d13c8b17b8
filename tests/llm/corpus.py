"""Helpers for small test corpora. All texts, labels and personal data are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopline.check_sql import check_sql
from hoopline.llm.tables import CORPUS_TABLES
from hoopline.sources.tables import input_path, create_local_df
from tests.comparison import assert_rows

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "id variant key plan row fields found verdict content origin part before number count words "
    "start hash name features probability rawPrediction prediction label weight lot size a.b"
).split()


def table(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def with_clashing_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns with collision-prone names, each set to its own name, plus an all-null column."""
    extra_columns = {name: F.lit(name) for name in (*CLASHING_COLUMNS, *extra_names)}
    return docs.withColumns({**extra_columns, "source": F.lit(None).cast("string")})


def assert_clashing_columns_preserved(rows: list) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def random_text(seed: int, n_words: int, alphabet: str = "bdfgklmnprstaeiou") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return (
        duckdb.read_parquet(input_path(data_dir, table_name))
        .to_arrow_table()
        .to_pylist()
    )


def assert_matches_sql(result: DataFrame, job_name: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for table_name in CORPUS_TABLES:
        if Path(path := input_path(data_dir, table_name)).exists():
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{path}')"
            )
    expected: pa.Table = connection.sql(check_sql(job_name)).to_arrow_table()
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, expected)
