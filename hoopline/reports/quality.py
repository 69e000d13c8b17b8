"""Data quality checks to run on the stage tables before they feed the model or the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from hoopline.functions.missing import finite_or_null, is_finite
from hoopline.schemas import INT, TEXT, schema_of
from hoopline.sources.tables import create_local_df

_ID_COLUMNS = ("entry_id",)


def _profile_struct(field: StructField) -> Column:
    value = F.col(field.name)
    is_measure = (
        isinstance(field.dataType, NumericType) and field.name not in _ID_COLUMNS
    )
    numeric_value = (value if is_measure else F.lit(None)).cast("double")
    return F.struct(value.isNull().alias("is_null"), numeric_value.alias("number"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with table shape, missing-value counts and range, in one scan."""
    numeric_value = F.col("value.number")
    counts = {
        "n_rows": F.count("*"),
        "n_null": F.count_if("value.is_null"),
        "n_non_finite": F.count_if(~is_finite(numeric_value)),
        "n_zero": F.count_if(numeric_value == 0),
    }
    stats = (
        df.select(
            F.posexplode(F.array(*map(_profile_struct, df.schema))).alias(
                "slot", "value"
            )
        )
        .groupBy("slot")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.min(finite_or_null(numeric_value)).alias("min_value"),
            F.max(finite_or_null(numeric_value)).alias("max_value"),
        )
    )
    names_schema = schema_of(slot=INT, column_name=TEXT)
    column_names = create_local_df(df.sparkSession, enumerate(df.columns), names_schema)
    return (
        column_names.join(stats, "slot", "left")
        .fillna(0, list(counts))
        .withColumn("n_cols", F.lit(len(df.columns)))
        .select(
            "column_name", "n_rows", "n_cols", *stats.drop("slot", "n_rows").columns
        )
    )


def find_stage_mismatches(team_stage: DataFrame, player_stage: DataFrame) -> DataFrame:
    """Return stage table mismatches per team and ``problem``, with the affected entry count."""
    team_key = ["site", "team"]
    entry_counts = player_stage.groupBy(*team_key, "playoff", "is_eastern").agg(
        F.count("*").alias("n")
    )
    listed_teams = team_stage.select(
        *team_key, "in_playoff", F.lit(True).alias("listed")
    )
    playoff_mismatch = F.col("listed") & ~F.col("playoff").eqNullSafe(
        F.col("in_playoff")
    )
    is_partly_null = F.count("is_eastern").between(1, F.count("*") - 1)
    teams = (
        entry_counts.join(listed_teams, team_key, "full")
        .groupBy(*team_key)
        .agg(
            F.sum("n").alias("n"),
            F.max("listed").alias("listed"),
            F.sum(F.when(playoff_mismatch, F.col("n"))).alias("n_differing"),
            (is_partly_null | (F.min("is_eastern") != F.max("is_eastern"))).alias(
                "mixed"
            ),
        )
    )
    checks = {
        "no_players": F.when(F.col("n").isNull(), F.lit(0).cast("long")),
        "no_team": F.when(F.col("listed").isNull(), F.col("n")),
        "playoff_differs": F.col("n_differing"),
        "mixed_conference": F.when(F.col("mixed"), F.col("n")),
    }
    problems = teams.withColumns(checks).unpivot(
        team_key, list(checks), "problem", "n_entries"
    )
    return problems.filter(F.col("n_entries").isNotNull())
