"""Text quality classification using supervised subword embeddings."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hoopline.llm.frames import apply_text_kernel, with_fields
from hoopline.llm.ragged import softmax
from hoopline.llm.sampling import DEFAULT_BOUNDS, SampleBounds, sample_by_labels
from hoopline.llm.subwords import SubwordModel, SubwordSettings, fit_subwords

THRESHOLD = 0.7
SETTINGS = SubwordSettings(char_ngrams=(1, 2, 3))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = DEFAULT_BOUNDS,
    settings: SubwordSettings = SETTINGS,
) -> SubwordModel:
    """Train on a sample of the labelled documents, limited by ``bounds``.

    ``labels`` has ``doc_id`` and ``quality`` columns; labels other than 0 and 1 are ignored. With
    no training examples, the model scores every text 0.5.
    """
    sample = sample_by_labels(docs, labels, "quality", bounds)
    model = fit_subwords(
        sample.texts, np.take(sample.classes, sample.labels), 2, settings
    )
    log_prior = np.zeros(2)
    log_prior[sample.classes] = np.log(sample.class_weights)
    return replace(model, biases=model.biases + log_prior)


def score_quality(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (the probability of quality 1) and ``predicted`` (1 if ``score >= threshold``).

    Scores depend only on the text, so duplicate rows get identical scores and ids may be null.
    Null, empty or blank text has no features and is scored from the model's biases alone. Does not
    trigger a shuffle.
    """

    def predict_batch(texts: pa.Array) -> dict:
        score = softmax(model.logits(texts))[:, 1]
        return {"score": score, "predicted": (score >= threshold).astype(np.int32)}

    return with_fields(
        docs, apply_text_kernel(predict_batch, "score double, predicted int")
    )
