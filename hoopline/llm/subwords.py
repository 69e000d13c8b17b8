"""Text classification by averaged hashed subword embeddings (Joulin et al., 2017).

A text's features are its word unigrams, word bigrams and within-word character n-grams. Each is
hashed to a row of the embedding matrix, and the mean embedding feeds a linear softmax classifier.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoopline.llm.frames import text_chunks
from hoopline.llm.ragged import (
    mix64,
    offsets_from_lengths,
    concat_ranges,
    softmax,
    segment_sums,
)
from hoopline.llm.words import Words, wrap_strings, strings_to_buffers

_NO_FEATURE = 0
# Damps the first updates of rare features, which would otherwise overfit to individual texts.
_ADAGRAD_INITIAL_ACCUMULATOR = 0.01


@dataclass(frozen=True)
class SubwordSettings:
    """Hyperparameters for the model size and stochastic gradient descent.

    Training runs for ``epochs`` passes over the examples, or longer to reach ``min_steps`` steps.
    """

    char_ngrams: tuple[int, ...] = (2, 3, 4)
    bucket_bits: int = 17
    dimensions: int = 8
    epochs: int = 5
    min_steps: int = 5000
    vector_rate: float = 100.0
    softmax_rate: float = 0.005
    seed: int = 42


@dataclass(frozen=True)
class _Features:
    """Hashed features for a batch of texts. Character n-grams are stored once per distinct word.

    ``grams`` has one row per character of the distinct words, indexed by ``gram_offsets``, and one
    column per n-gram size. ``pairs`` holds the bucket of the bigram ending at each word.
    """

    word_offsets: np.ndarray
    entry_of_word: np.ndarray
    whole_words: np.ndarray
    pairs: np.ndarray
    grams: np.ndarray
    gram_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, settings: SubwordSettings) -> "_Features":
        def to_buckets(hashes: np.ndarray) -> np.ndarray:
            return np.maximum(
                (hashes >> np.uint64(64 - settings.bucket_bits)).astype(np.int32), 1
            )

        words = Words.of(texts)
        hashes = words.hashes()
        # Bigrams are keyed by the difference of their word hashes, so all doubled words collide.
        bigrams = to_buckets(mix64(np.diff(hashes, prepend=np.uint64(0))))
        bigrams[words.offsets[:-1][words.counts > 0]] = _NO_FEATURE

        vocabulary, vocab_indices = words.vocabulary()
        padded = wrap_strings(vocabulary, " ", " ")
        code_points = np.frombuffer(
            str(strings_to_buffers(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(padded).to_numpy()
        remaining = -concat_ranges(-lengths, lengths)
        rolling_hash = np.zeros(len(code_points), np.uint64)
        columns = []
        for size in range(1, max(settings.char_ngrams) + 1):
            rolling_hash = mix64(rolling_hash + np.roll(code_points, 1 - size))
            if size in settings.char_ngrams:
                columns.append(to_buckets(rolling_hash) * (remaining >= size))
        ngrams = np.column_stack(columns)
        return cls(
            words.offsets,
            vocab_indices,
            to_buckets(hashes),
            bigrams,
            ngrams,
            offsets_from_lengths(lengths),
        )

    def bag(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one text's distinct feature buckets and their relative frequencies."""
        word_slice = slice(*self.word_offsets[text_index : text_index + 2])
        vocab_indices = self.entry_of_word[word_slice]
        starts = self.gram_offsets[vocab_indices]
        ends = self.gram_offsets[vocab_indices + 1]
        ngrams = self.grams.take(concat_ranges(starts, ends - starts), axis=0).ravel()
        all_buckets = np.concatenate(
            [self.whole_words[word_slice], self.pairs[word_slice], ngrams]
        )
        buckets, counts = np.unique(
            all_buckets[all_buckets != _NO_FEATURE], return_counts=True
        )
        return buckets, (counts / counts.sum()).astype(np.float32)

    def totals(self, table: np.ndarray) -> np.ndarray:
        """Sum the rows of ``table`` indexed by each text's feature buckets."""
        char_sums = sum(table.take(column, axis=0) for column in self.grams.T)
        vocab_sums = segment_sums(char_sums, self.gram_offsets, table.dtype)
        word_sums = vocab_sums.take(self.entry_of_word, axis=0)
        word_sums += table.take(self.whole_words, axis=0) + table.take(
            self.pairs, axis=0
        )
        return segment_sums(word_sums, self.word_offsets)


@dataclass(frozen=True)
class SubwordModel:
    """A fitted model: one embedding per hash bucket, plus the softmax weights and biases."""

    settings: SubwordSettings
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean feature embedding, or a zero vector if it has no words."""
        feature_mask = (np.arange(len(self.vectors)) != _NO_FEATURE).astype(np.int32)
        embeddings = np.zeros((len(texts), self.settings.dimensions))
        for chunk in text_chunks(texts):
            features = _Features.of(texts[chunk], self.settings)
            n_features = np.maximum(features.totals(feature_mask), 1)
            embeddings[chunk] = features.totals(self.vectors) / n_features[:, None]
        return embeddings

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return one row of class logits per text. Apply softmax to get probabilities."""
        return (self.embed(texts)[:, :, None] * self.weights).sum(axis=1) + self.biases


def fit_subwords(
    texts: pa.Array, labels: np.ndarray, n_classes: int, settings: SubwordSettings
) -> SubwordModel:
    """Jointly train embeddings and softmax, one text per step, with linear learning rate decay.

    Embedding updates are scaled by their past gradients (AdaGrad). Otherwise noise from frequent
    features, such as single letters, would dominate the informative ones.
    """
    bags = []
    for chunk in text_chunks(texts):
        bags += map(
            _Features.of(texts[chunk], settings).bag, range(chunk.stop - chunk.start)
        )
    rng = np.random.default_rng(settings.seed)
    vectors = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    weights = rng.normal(0, 0.5, (settings.dimensions, n_classes)).astype(np.float32)
    biases = np.zeros(n_classes, np.float32)
    accumulators = np.full(len(vectors), _ADAGRAD_INITIAL_ACCUMULATOR, np.float32)
    n_steps = max(settings.epochs * len(bags), settings.min_steps) if bags else 0
    for step in range(n_steps):
        if step % len(bags) == 0:
            order = rng.permutation(len(bags))
        example_index = order[step % len(bags)]
        buckets, frequencies = bags[example_index]
        bucket_vectors = vectors.take(buckets, axis=0)
        embedding = frequencies @ bucket_vectors
        error = softmax(embedding @ weights + biases)
        error[labels[example_index]] -= 1
        gradient = weights @ error
        decay = 1 - step / n_steps
        accumulators[buckets] += frequencies**2 * (gradient @ gradient)
        step_sizes = (
            settings.vector_rate * decay * frequencies / np.sqrt(accumulators[buckets])
        )
        vectors[buckets] = bucket_vectors - np.outer(step_sizes, gradient)
        weights -= settings.softmax_rate * decay * np.outer(embedding, error)
        biases -= settings.softmax_rate * decay * error
    return SubwordModel(settings, vectors, weights, biases)
