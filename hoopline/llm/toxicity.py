"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.llm import lexicons
from hoopline.llm.frames import (
    apply_text_kernel,
    text_chunks,
    unique_column_name,
    with_fields,
)
from hoopline.llm.lexicons import LearnedLexicon, is_in_terms
from hoopline.llm.ragged import SpanHasher, segment_ids, segment_sums
from hoopline.llm.sampling import DEFAULT_BOUNDS, SampleBounds, sample_by_labels
from hoopline.llm.words import Words, alphanumeric, between, not_blank

THRESHOLD = 0.3

_PRONOUN_WINDOW_WORDS = 4
_BURST_WINDOW_WORDS = 200
_SHINGLE_SIZE = 3
_N_FOLDS = 5
_MIN_EXAMPLES_PER_LEAF = 5
_MIN_VARIANCE_EXPLAINED = 0.05
_PRIOR_STEPS = 20


def _pronoun_proximity(
    words: Words, hits: np.ndarray, is_pronoun: np.ndarray
) -> np.ndarray:
    """Return each hit's inverse distance to the nearest pronoun in its text; 0 if out of range."""
    text_indices = words.text_of(hits)
    proximity = np.zeros(len(hits))
    for distance in range(_PRONOUN_WINDOW_WORDS, 0, -1):
        for neighbours in (hits - distance, hits + distance):
            in_bounds = (neighbours >= words.offsets[text_indices]) & (
                neighbours < words.offsets[text_indices + 1]
            )
            proximity[in_bounds & is_pronoun.take(neighbours, mode="clip")] = (
                1 / distance
            )
    return proximity


def _max_hits_per_window(words: Words, hits: np.ndarray) -> np.ndarray:
    """Return each text's maximum hits in a sliding word window, which length cannot dilute."""
    text_indices = words.text_of(hits)
    max_hits = np.zeros(len(words.counts))
    window_ends = np.minimum(
        hits + _BURST_WINDOW_WORDS, words.offsets[text_indices + 1]
    )
    np.maximum.at(
        max_hits,
        text_indices,
        np.searchsorted(hits, window_ends) - np.arange(len(hits)),
    )
    return max_hits


def dense_features(texts: pa.Array, lexicon: LearnedLexicon) -> dict[str, np.ndarray]:
    """Compute the model's features by name, one value per text. A *hit* is a word in any lexicon."""
    words = lexicons.split_words(texts)
    vocabulary, vocab_indices = words.vocabulary()
    normalised, is_obfuscated = lexicons.normalise_words(vocabulary)
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(np.diff(words.text_offsets) - 1, 1)

    def word_rate(mask: np.ndarray) -> np.ndarray:
        return (
            np.diff(np.searchsorted(np.flatnonzero(mask[vocab_indices]), words.offsets))
            / n_words
        )

    def byte_rate(mask: np.ndarray) -> np.ndarray:
        return (
            np.diff(np.searchsorted(np.flatnonzero(mask), words.text_offsets)) / n_bytes
        )

    lexicon_masks = {
        category: is_in_terms(normalised, terms)
        for category, terms in lexicons.BUILTIN_LEXICONS.items()
    }
    lexicon_masks["learned"] = is_in_terms(normalised, lexicon.words)
    is_hit = np.any([*lexicon_masks.values()], axis=0)
    is_pronoun = is_in_terms(normalised, lexicons.SECOND_PERSON)
    hits = np.flatnonzero(is_hit[vocab_indices])
    hit_offsets = np.searchsorted(hits, words.offsets)
    return {
        "hit_density": word_rate(is_hit),
        "n_hits": np.diff(hit_offsets),
        "largest_burst": _max_hits_per_window(words, hits),
        **{
            f"{category}_density": word_rate(mask)
            for category, mask in lexicon_masks.items()
        },
        "hit_or_stem_density": word_rate(
            is_hit | lexicons.has_stem(normalised, lexicon.stems)
        ),
        "second_person_density": word_rate(is_pronoun),
        "second_person_proximity": segment_sums(
            _pronoun_proximity(words, hits, is_pronoun[vocab_indices]), hit_offsets
        ),
        "capital_rate": byte_rate(between(words.data, "A", "Z")),
        "shouting_rate": word_rate(
            pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False)
        ),
        "punctuation_rate": byte_rate(
            not_blank(words.data) & ~alphanumeric(words.data)
        ),
        "exclamation_rate": byte_rate(words.data == ord("!")),
        "obfuscation_rate": word_rate(is_obfuscated),
        "obfuscated_hit_rate": word_rate(is_obfuscated & is_hit),
    }


def _feature_rows(texts: pa.Array, lexicon: LearnedLexicon) -> list[np.ndarray]:
    return list(np.column_stack([*dense_features(texts, lexicon).values()]))


def _minhash_signatures(texts: pa.Array) -> np.ndarray:
    """Compute one MinHash per text over word shingles. Near-duplicates usually share it."""
    signatures = np.iinfo(np.uint64).max - np.arange(len(texts), dtype=np.uint64)
    for chunk in text_chunks(texts):
        words = Words.of(texts[chunk])
        starts = words.window_starts(_SHINGLE_SIZE)
        hashes = SpanHasher(words.hashes())(starts, starts + _SHINGLE_SIZE)
        np.minimum.at(signatures[chunk], segment_ids(words.offsets)[starts], hashes)
    return signatures


def _cross_fit_features(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[LearnedLexicon, pa.Table]:
    """Return the lexicon fitted on all folds, and each text's ``fold`` and out-of-fold ``features``.

    Near-duplicates share a fold and count once, so their benign words are not learned as toxic.
    """
    _, first_indices, group_ids = np.unique(
        _minhash_signatures(texts), return_index=True, return_inverse=True
    )
    group_folds = (
        np.argsort(np.argsort(is_toxic[first_indices], kind="stable")) % _N_FOLDS
    )
    *out_of_fold_lexicons, full_lexicon = lexicons.learn_lexicons(
        texts.take(first_indices), is_toxic[first_indices], group_folds, _N_FOLDS
    )
    features = {}
    for fold, lexicon in enumerate(out_of_fold_lexicons):
        text_indices = np.flatnonzero(group_folds[group_ids] == fold)
        fold_texts = texts.take(text_indices)
        for chunk in text_chunks(fold_texts):
            features.update(
                zip(text_indices[chunk], _feature_rows(fold_texts[chunk], lexicon))
            )
    ordered_features = [features[index] for index in range(len(texts))]
    return full_lexicon, pa.table(
        {"fold": group_folds[group_ids], "features": ordered_features}
    )


def _calibrate(holdout_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression from the classifier's ``probability`` to the observed toxic rate.

    Evenly spaced points on the diagonal serve as a prior for ranges with few or no examples.
    """
    probability = F.col("id") / _PRIOR_STEPS
    prior_df = holdout_df.sparkSession.range(_PRIOR_STEPS + 1, numPartitions=1).select(
        array_to_vector(F.array(1 - probability, probability)), probability, F.lit(1.0)
    )
    isotonic = IsotonicRegression(
        featuresCol="probability",
        featureIndex=1,
        weightCol="weight",
        predictionCol="score",
    )
    return isotonic.fit(
        holdout_df.select("probability", "label", "weight").union(prior_df)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon with either a calibrated GBT pipeline or a constant fallback score."""

    lexicon: LearnedLexicon
    scorer: PipelineModel | float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = DEFAULT_BOUNDS,
    n_trees: int = 10,
    depth: int = 2,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a toxicity model on a sample of the labelled documents, limited by ``bounds``.

    ``labels`` has ``doc_id`` and ``toxic``; labels other than 0 and 1 are ignored. The trees train
    on 80% of the sample and are calibrated on the rest. If the training split lacks either class,
    every text is scored with the sample's toxic rate, or 0 if the sample is empty.
    """
    sample = sample_by_labels(docs, labels, "toxic", bounds)
    is_toxic = np.array(sample.classes, np.int64)[sample.labels]
    weights = sample.class_weights[sample.labels]
    lexicon, table = _cross_fit_features(sample.texts, is_toxic)
    n_minority = int(
        np.bincount(is_toxic[table["fold"].to_numpy() > 0], minlength=2).min()
    )
    toxic_rate = float(weights @ is_toxic / max(len(is_toxic), 1))
    if not n_minority:
        return ToxicityModel(lexicon, toxic_rate)

    table = table.append_column("label", [is_toxic]).append_column("weight", [weights])
    examples_df = docs.sparkSession.createDataFrame(table).coalesce(1)
    examples_df = examples_df.withColumn("features", array_to_vector("features"))
    gbt = GBTClassifier(
        weightCol="weight",
        predictionCol="",
        maxIter=n_trees,
        maxDepth=depth,
        maxBins=128,
        stepSize=0.3,
        minInstancesPerNode=min(_MIN_EXAMPLES_PER_LEAF, n_minority // 2 + 1),
        # GBT maps the labels to -1 and 1, so their variance is 4 p (1 - p).
        minInfoGain=_MIN_VARIANCE_EXPLAINED * 4 * toxic_rate * (1 - toxic_rate),
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    gbt_model = gbt.fit(examples_df.filter("fold > 0"))
    calibrator = _calibrate(gbt_model.transform(examples_df.filter("fold = 0")))
    return ToxicityModel(lexicon, PipelineModel([gbt_model, calibrator]))


def _score_rows(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Compute ``score``, nesting the input in ``row`` to avoid collisions with model columns."""
    row = F.struct("*").alias("row")
    if isinstance(model.scorer, float):
        return docs.select(row, F.lit(model.scorer).alias("score"))
    lexicon = model.lexicon
    features = apply_text_kernel(
        lambda texts: {"x": _feature_rows(texts, lexicon)}, "x array<double>"
    )
    return model.scorer.transform(
        docs.select(row, array_to_vector(features["x"]).alias("features"))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the toxicity probability, and ``predicted``, 1 if ``score >= threshold``.

    Scores depend only on the text, so duplicate rows score the same and ids may be null. Null or
    empty texts have all-zero features and are scored normally. No shuffle is required.
    """
    result_col = unique_column_name(docs, "verdict")
    fields = F.struct(
        "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
    scored_df = _score_rows(docs, model).select("row.*", fields.alias(result_col))
    return with_fields(scored_df, F.col(result_col)).drop(result_col)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return _score_rows(docs, model).filter(F.col("score") < threshold).select("row.*")
