"""Feature and model jobs over ``player_stage``. ``settings`` holds the four model parameters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hoopline.model import (
    components,
    features,
    inspection,
    per_site,
    split,
    statistics,
    validation,
)
from hoopline.model.experiment import run_experiment
from hoopline.model.playoff import Holdout, PlayoffModel
from hoopline.model.settings import DEFAULT_SETTINGS, MAX_BINS, ModelSettings
from hoopline.operators.clustering import k_means
from hoopline.operators.neighbours import nearest_neighbours
from hoopline.operators.reshape import select_and_rename
from hoopline.sources.scratch import resolve_output_folder
from hoopline.sources.tables import read_input, write_json_lines, write_table


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "player_stage")


def position_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of each player's season statistics within their position."""
    return statistics.position_z_scores(_read_entries(spark, data_dir))


def playoff_stat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each statistic's effect size between players on playoff teams and the rest."""
    return statistics.playoff_effect_sizes(_read_entries(spark, data_dir))


def stat_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the 32 statistics, whose redundancy motivates PCA."""
    return statistics.correlations(_read_entries(spark, data_dir))


def stat_bin_edges(
    spark: SparkSession, data_dir: str, n_bins: int = MAX_BINS
) -> DataFrame:
    """Compute approximate equal-frequency bin edges for each statistic."""
    return statistics.bin_edges(_read_entries(spark, data_dir), n_bins)


def one_hot_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each entry's position over all positions in the data."""
    return features.one_hot_positions(_read_entries(spark, data_dir))


def split_train_test(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each entry to the training or test set."""
    return split.with_split(_read_entries(spark, data_dir), settings).select(
        "entry_id", "split"
    )


def split_by_name(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split without random shuffling: number the entries by name and hold out the last ones."""
    return split.split_by_name(_read_entries(spark, data_dir), settings)


def scale_stats(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Scale the 32 statistics to unit variance with a scaler fitted on the training set."""
    return components.scaled_stats(_read_entries(spark, data_dir), settings)


def project_components(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project each entry's scaled statistics onto the principal components."""
    return components.projected_stats(_read_entries(spark, data_dir), settings)


def explained_variance(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each component's individual and cumulative explained variance ratio."""
    return components.explained_variance(_read_entries(spark, data_dir), settings)


def playoff_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the playoff model and write its test metrics, explained variance and top features."""
    return run_experiment(
        _read_entries(spark, data_dir), settings, resolve_output_folder(spark, output)
    )


def playoff_model_test_refit(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate the model with the scaler and PCA refitted on the test set.

    This practice is unsound. The job exists for comparison with metrics obtained that way.
    """
    holdout = Holdout.of(_read_entries(spark, data_dir), settings)
    return holdout.scores(holdout.fit(settings).with_components_of(holdout.test))


def train_tree(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the playoff decision tree and return the rule at each node."""
    model = Holdout.of(_read_entries(spark, data_dir), settings).fit(settings)
    return inspection.tree_rules(spark, model)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    k: int = 10,
) -> DataFrame:
    """Return the playoff decision tree's top ``k`` features by importance."""
    model = Holdout.of(_read_entries(spark, data_dir), settings).fit(settings)
    return inspection.top_features(spark, model, k)


def predict_playoff(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save the model, then reload it and write its predictions for the test set."""
    output = resolve_output_folder(spark, output)
    holdout = Holdout.of(_read_entries(spark, data_dir), settings)
    holdout.fit(settings).save(f"{output}/model")
    scored_df = PlayoffModel.load(f"{output}/model").predict(holdout.test)
    predictions_df = scored_df.select("entry_id", "label", "prediction", "probability")
    return write_table(predictions_df, f"{output}/predictions")


def compare_components(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    counts: Sequence[int] = (5, 10),
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate the model for each component count, write the runs and identify the best."""
    runs_df = validation.compare_component_counts(
        _read_entries(spark, data_dir), counts, settings
    )
    written_df = write_json_lines(
        runs_df, f"{resolve_output_folder(spark, output)}/component_runs"
    )
    return written_df.drop("test_share", "seed", "shuffle")


def cross_validate_by_team(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = 5,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cross-validate the model with whole teams held out."""
    return validation.cross_validate(_read_entries(spark, data_dir), n_folds, settings)


def playoff_model_per_site(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit and evaluate a separate model for each league."""
    return per_site.evaluate_per_site(_read_entries(spark, data_dir), settings)


def player_archetypes(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cluster players into playing styles by k-means on their components, largest cluster first."""
    points_df = components.component_points(_read_entries(spark, data_dir), settings)
    column_mapping = {"entry_id": "id", "archetype": "group", "distance": "distance"}
    return select_and_rename(k_means(points_df, k, settings.seed), column_mapping)


def similar_players(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    slack: float = 2.0,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find each player's ``k`` approximate nearest neighbours in PCA space, across all leagues.

    A returned neighbour is at most ``slack`` times as far as the true one. The default gives
    about 99% recall, and a ``slack`` of 1 makes the search exact.
    """
    points_df = components.component_points(_read_entries(spark, data_dir), settings)
    return nearest_neighbours(points_df, k, slack).withColumnRenamed("id", "entry_id")
