"""Language identification using averaged subword embeddings, with calibrated rejection."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hoopline.llm.frames import apply_text_kernel, with_fields
from hoopline.llm.ragged import softmax
from hoopline.llm.sampling import DEFAULT_BOUNDS, SampleBounds, sample_by_column
from hoopline.llm.subwords import SubwordModel, SubwordSettings, fit_subwords

UNDETERMINED = "und"
MAX_ERROR = 0.01
SETTINGS = SubwordSettings(char_ngrams=(2, 3, 4), epochs=3)

_CALIBRATION_SHARE = 0.2
_TEMPERATURES = np.geomspace(0.25, 16, 49)


@dataclass(frozen=True)
class LanguageModel:
    """A temperature-scaled classifier that rejects predictions scoring below ``threshold``."""

    languages: list[str]
    classifier: SubwordModel
    temperature: float
    threshold: float


def _logits(classifier: SubwordModel, texts: pa.Array) -> np.ndarray:
    return classifier.logits(pc.utf8_lower(texts))


def calibrate(
    logits: np.ndarray, labels: np.ndarray, max_error: float
) -> tuple[float, float]:
    """Return the temperature that minimises held-out log loss, and the rejection threshold.

    The threshold is the lowest score, at least 0.5, that keeps the error rate of accepted
    predictions within ``max_error``. Label smoothing with a total weight of one example prevents
    overconfidence when the sample has no errors.
    """
    if not len(labels):
        return 1.0, 0.5
    targets = np.eye(logits.shape[1])[labels] + 1 / logits.size
    losses = [
        -(targets * np.log(softmax(logits / t) + 1e-300)).sum() for t in _TEMPERATURES
    ]
    temperature = float(_TEMPERATURES[np.argmin(losses)])
    scores = softmax(logits / temperature).max(axis=1)
    is_error = logits.argmax(axis=1) != labels
    for threshold in np.unique(
        np.append(np.nextafter(scores[is_error], 2), 0).clip(0.5)
    ):
        if (
            is_error[scores >= threshold].sum()
            <= max_error * (scores >= threshold).sum()
        ):
            break
    return temperature, float(threshold)


def fit_languages(
    docs: DataFrame,
    bounds: SampleBounds = DEFAULT_BOUNDS,
    settings: SubwordSettings = SETTINGS,
    max_error: float = MAX_ERROR,
) -> LanguageModel:
    """Train on a sample of the documents with a non-null ``lang``, limited by ``bounds``.

    For each language, 20% of the examples are held out for calibration. With no training examples,
    the model classifies every text as undetermined.
    """
    sample = sample_by_column(docs, "lang", bounds)
    languages = sample.classes or [UNDETERMINED]
    is_holdout = np.zeros(len(sample.labels), bool)
    for label in range(len(languages)):
        indices = np.flatnonzero(sample.labels == label)
        is_holdout[indices[: int(_CALIBRATION_SHARE * len(indices))]] = True
    train_texts = pc.utf8_lower(sample.texts.filter(~is_holdout))
    classifier = fit_subwords(
        train_texts, sample.labels[~is_holdout], len(languages), settings
    )
    holdout_logits = _logits(classifier, sample.texts.filter(is_holdout))
    return LanguageModel(
        languages,
        classifier,
        *calibrate(holdout_logits, sample.labels[is_holdout], max_error)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred``, its calibrated ``score`` and a ``rejected`` flag.

    Predictions scoring below the model's threshold are rejected. Null texts and texts without
    letters get ``und`` with a score of 0. Ties resolve to the first language in sorted order.
    Results depend only on the text, so duplicate rows get identical results and ids may be null.
    Does not trigger a shuffle.
    """

    def predict_batch(texts: pa.Array) -> dict:
        probs = softmax(_logits(model.classifier, texts) / model.temperature)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        lang_pred = np.where(
            has_letter, np.take(model.languages, probs.argmax(axis=1)), UNDETERMINED
        )
        score = np.where(lang_pred == UNDETERMINED, 0.0, probs.max(axis=1))
        return {
            "lang_pred": lang_pred,
            "score": score,
            "rejected": score < model.threshold,
        }

    return with_fields(
        docs,
        apply_text_kernel(
            predict_batch, "lang_pred string, score double, rejected boolean"
        ),
    )
