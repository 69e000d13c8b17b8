"""Build the label and features from the wide player table, selecting all columns by name."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.functions.missing import UNKNOWN_TEXT, finite_or_zero_array
from hoopline.operators.joins import skew_safe_join
from hoopline.operators.ordered import with_row_number
from hoopline.schemas import LONG, TEXT, WIDE_STATS, schema_of
from hoopline.sources.scratch import materialize

# Columns passed to the tree untransformed, alongside the position indicators and PCA components.
BASE_FEATURES = (
    "is_eastern",
    "height",
    "weight",
    "birth",
    "age",
    "exp",
    "in_season",
    "guaranteed",
)
INDICATOR_PREFIX = "is_"
POSITION_INDEX_SCHEMA = schema_of(pos=TEXT, slot=LONG)


def label() -> Column:
    """Return 1 for entries on a playoff team and 0 otherwise, including when the flag is null."""
    return F.col("playoff").eqNullSafe(1).cast("int")


def position() -> Column:
    """Return the entry's position, treating null as its own category."""
    return F.coalesce("pos", F.lit(UNKNOWN_TEXT))


def component_names(n_components: int) -> list[str]:
    """Return the component column names: ``pca1``, ``pca2`` and so on."""
    return [f"pca{number}" for number in range(1, n_components + 1)]


def with_vector(
    entries: DataFrame, output_col: str, input_cols: Sequence[str]
) -> DataFrame:
    """Assemble the columns into a vector, filling missing values with 0 so no rows are dropped.

    Cleaning one array is faster than cleaning each column for a ``VectorAssembler``, whose
    generated code grows too large for the JVM to compile.
    """
    vector = array_to_vector(finite_or_zero_array(input_cols))
    metadata = {"ml_attr": {"num_attrs": len(input_cols)}}
    return entries.select("*", vector.alias(output_col, metadata=metadata))


def with_stats(entries: DataFrame) -> DataFrame:
    """Add the 32 statistics as the vector ``stats``."""
    return with_vector(entries, "stats", WIDE_STATS)


def select_model_inputs(entries: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Select the model's input columns, followed by ``keep_cols``."""
    return with_stats(with_vector(entries, "base", BASE_FEATURES)).select(
        "entry_id",
        label().alias("label"),
        position().alias("pos"),
        "base",
        "stats",
        *keep_cols,
    )


def vector_to_columns(
    df: DataFrame, vector_col: str, names: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Select ``keep_cols``, followed by one double column per vector element."""
    element_exprs = [
        f"_values[{index}] AS `{name}`" for index, name in enumerate(names)
    ]
    return df.withColumn("_values", vector_to_array(vector_col)).selectExpr(
        *keep_cols, *element_exprs
    )


@dataclass(frozen=True)
class Positions:
    """A materialized ``size``-row lookup from ``pos`` to a 1-based ``slot``, in code point order."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, entries: DataFrame) -> "Positions":
        """Index the entries' distinct positions, with no limit on cardinality."""
        distinct_df = entries.select(position().alias("pos")).distinct()
        lookup_df = materialize(with_row_number(distinct_df, "slot", ["pos"]))
        return cls(lookup_df, lookup_df.count())

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Add the sparse one-hot vector ``indicators``, which is all zeros for unseen positions."""
        nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": self.size + 1}}
        index = F.coalesce(F.col("slot") - 1, F.lit(self.size)).alias(
            "_index", metadata=nominal_metadata
        )
        indexed_df = skew_safe_join(df, self.table, ["pos"]).select(*df.columns, index)
        encoder = OneHotEncoder(
            inputCol="_index", outputCol="indicators", dropLast=True
        )
        # Mark the indicators as numeric so the tree splits them by threshold like other features.
        numeric_metadata = {"ml_attr": {"num_attrs": self.size}}
        encoded_df = encoder.fit(indexed_df).transform(indexed_df)
        return encoded_df.withMetadata("indicators", numeric_metadata).drop("_index")


def one_hot_positions(entries: DataFrame, inline_up_to: int = 256) -> DataFrame:
    """Return one row per entry and distinct position, with ``value`` 1 for the entry's position.

    Up to ``inline_up_to`` positions are inlined as a literal to avoid a shuffle. More use a join.
    """
    entry_positions_df = entries.select("entry_id", position().alias("pos"))
    collected_positions = sorted(
        row.pos
        for row in entry_positions_df.select("pos").distinct().take(inline_up_to + 1)
    )
    if len(collected_positions) <= inline_up_to:
        categories = F.lit(collected_positions).cast("array<string>")
        exploded_df = entry_positions_df.select(
            "*", F.posexplode(categories).alias("slot", "category")
        )
        exploded_df = exploded_df.withColumn("slot", F.col("slot") + 1)
    else:
        positions = Positions.of(entries)
        all_slots = F.explode(F.sequence(F.lit(1), F.lit(positions.size)))
        lookup_df = positions.table.withColumnRenamed("pos", "category")
        exploded_df = skew_safe_join(
            entry_positions_df.withColumn("slot", all_slots),
            lookup_df,
            ["slot"],
            "inner",
        )
    return exploded_df.select(
        "entry_id",
        F.concat(F.lit(INDICATOR_PREFIX), "category").alias("indicator"),
        "slot",
        (F.col("category") == F.col("pos")).cast("int").alias("value"),
    )
