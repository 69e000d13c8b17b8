"""Scale the 32 statistics and reduce them to principal components.

Neither step mean-centres the data, so a player with no games keeps an all-zero vector.
"""

import math
from itertools import accumulate

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, PCAModel, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.model.features import component_names, vector_to_columns, with_stats
from hoopline.model.settings import ModelSettings
from hoopline.model.split import TRAIN, part, with_split
from hoopline.schemas import DOUBLE, INT, WIDE_STATS, schema_of
from hoopline.sources.tables import create_local_df

SCALED_COL = "scaled"
COMPONENTS_COL = "components"

_VARIANCE_REPORT_SCHEMA = schema_of(component=INT, ratio=DOUBLE, cumulative=DOUBLE)


def _fit_scaled_pipeline(df: DataFrame, *extra_stages: PCA) -> PipelineModel:
    stats_df = df.select("stats")
    if len(df.select().take(2)) < 2:
        # MLlib needs at least two rows. Substitute two all-zero rows, which also have no variance.
        zeros_df = df.sparkSession.range(2).withColumns(
            dict.fromkeys(WIDE_STATS, F.lit(0.0))
        )
        stats_df = with_stats(zeros_df).select("stats")
    scaler = StandardScaler(
        inputCol="stats", outputCol=SCALED_COL, withMean=False, withStd=True
    )
    return Pipeline(stages=[scaler, *extra_stages]).fit(stats_df)


def fit_scaler(df: DataFrame) -> PipelineModel:
    """Fit a scaler on ``stats``. The model adds the vector column ``SCALED_COL``."""
    return _fit_scaled_pipeline(df)


def fit_pca(df: DataFrame, n_components: int) -> PipelineModel:
    """Fit a scaler and PCA on ``stats``. The model adds the vector column ``COMPONENTS_COL``."""
    return _fit_scaled_pipeline(
        df, PCA(k=n_components, inputCol=SCALED_COL, outputCol=COMPONENTS_COL)
    )


def explained_variance_ratios(pca: PCAModel) -> list[tuple[float | None, float | None]]:
    """Return (ratio, cumulative ratio) per component. Both are None if total variance is zero."""
    ratios = pca.explainedVariance.toArray().tolist()
    if math.isnan(ratios[0]):
        return [(None, None)] * len(ratios)
    return [
        (ratio, min(cumulative, 1.0))
        for ratio, cumulative in zip(ratios, accumulate(ratios))
    ]


def variance_report(spark: SparkSession, pca: PCAModel) -> DataFrame:
    """Return ``explained_variance_ratios`` as a DataFrame with one row per component."""
    rows = [
        (component, *ratios)
        for component, ratios in enumerate(explained_variance_ratios(pca), start=1)
    ]
    return create_local_df(spark, rows, _VARIANCE_REPORT_SCHEMA)


def _stats_with_split(entries: DataFrame, settings: ModelSettings) -> DataFrame:
    return with_stats(with_split(entries, settings)).select(
        "entry_id", "split", "stats"
    )


def _with_components(entries: DataFrame, settings: ModelSettings) -> DataFrame:
    stats_df = _stats_with_split(entries, settings)
    return fit_pca(part(stats_df, TRAIN), settings.n_components).transform(stats_df)


def scaled_stats(entries: DataFrame, settings: ModelSettings) -> DataFrame:
    """Divide each entry's statistics by their standard deviation in the training set."""
    stats_df = _stats_with_split(entries, settings)
    scaled_df = fit_scaler(part(stats_df, TRAIN)).transform(stats_df)
    return vector_to_columns(scaled_df, SCALED_COL, WIDE_STATS, "entry_id", "split")


def projected_stats(entries: DataFrame, settings: ModelSettings) -> DataFrame:
    """Project each entry onto the training set's principal components, one column per component."""
    names = component_names(settings.n_components)
    projected_df = _with_components(entries, settings)
    return vector_to_columns(projected_df, COMPONENTS_COL, names, "entry_id", "split")


def component_points(entries: DataFrame, settings: ModelSettings) -> DataFrame:
    """Return each entry's ``id`` and its principal components as the array ``point``."""
    return _with_components(entries, settings).select(
        F.col("entry_id").alias("id"), vector_to_array(COMPONENTS_COL).alias("point")
    )


def explained_variance(entries: DataFrame, settings: ModelSettings) -> DataFrame:
    """Fit PCA on the training set and return its ``variance_report``."""
    pipeline_model = fit_pca(
        part(_stats_with_split(entries, settings), TRAIN), settings.n_components
    )
    return variance_report(entries.sparkSession, pipeline_model.stages[-1])
