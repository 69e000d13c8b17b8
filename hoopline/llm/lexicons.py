"""Toxicity lexicons: built-in word lists and a lexicon learned from labelled texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoopline.llm.frames import text_chunks
from hoopline.llm.ragged import (
    offsets_from_lengths,
    segment_ids,
    run_offsets,
    segment_sums,
)
from hoopline.llm.words import (
    Words,
    alphanumeric,
    between,
    strings_from_buffers,
    strings_to_buffers,
)

# Common abusive English terms, by category. Other languages rely on the learned lexicon.
BUILTIN_LEXICONS = {
    "insult": (
        "coward creep disgusting dumb fool idiot idiots imbecile jerk liar loser losers moron "
        "morons pathetic scum stupid ugly useless worthless"
    ).split(),
    "profanity": "asshole bastard bitch bullshit crap damn fuck fucking shit".split(),
    "threat": "choke destroy hurt kill murder punch shoot stab strangle".split(),
}
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your youre yours yourself du dich dir dein deine euch tu toi ton vous votre tú usted"
).split()

# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)
_IS_WORD_BYTE = np.array(
    [chr(byte) not in string.whitespace + ',;:/?"()' for byte in range(256)]
)

_STEM_LENGTHS = (3, 4, 5, 6, 7)

# Assumed lift (frequency in toxic texts relative to clean texts) of toxic words and stems.
_WORD_LIFT = 200
_STEM_LIFT = 20
_MIN_TEXTS = 3


def split_words(texts: pa.Array) -> Words:
    """Split texts on whitespace and on punctuation that is not used for obfuscation."""
    return Words.of(texts, _IS_WORD_BYTE.take)


def normalise_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased, deobfuscated words and a mask of those that were obfuscated.

    Handles leetspeak (``1d10t``), inserted punctuation (``i.d.i.o.t``) and repeated characters
    (``idiooot``).
    """
    trimmed = pc.ascii_trim(pc.utf8_lower(words), string.punctuation)
    raw, offsets = strings_to_buffers(trimmed)
    decoded = _LEETSPEAK_TABLE.take(raw)
    runs = run_offsets(decoded, segment_ids(offsets))
    is_repeat = np.repeat(np.diff(runs) >= 3, np.diff(runs)) & (decoded < 0x80)
    is_repeat[runs[:-1]] = False
    keep_mask = alphanumeric(decoded) & ~is_repeat
    is_changed = (decoded != raw) | ~keep_mask & (raw != ord("'")) & (raw != ord("-"))
    is_obfuscated = segment_sums(is_changed, offsets, bool) & segment_sums(
        between(raw, "a", "z"), offsets, bool
    )
    return (
        strings_from_buffers(
            decoded[keep_mask],
            offsets_from_lengths(segment_sums(keep_mask, offsets, np.int64)),
        ),
        is_obfuscated,
    )


def _stems(words: pa.Array, length: int) -> pa.Array:
    return pc.utf8_slice_codeunits(words, 0, length)


def is_in_terms(words: pa.Array, terms: list[str]) -> np.ndarray:
    """Return a mask of the words that appear in ``terms``."""
    return pc.is_in(words, pa.array(terms, words.type)).to_numpy(zero_copy_only=False)


def has_stem(normalised_words: pa.Array, stems: list[str]) -> np.ndarray:
    """Return a mask of the normalised words that start with any of ``stems``."""
    is_match = np.zeros(len(normalised_words), bool)
    for length in {len(stem) for stem in stems}:
        is_match |= is_in_terms(_stems(normalised_words, length), stems)
    return is_match


@dataclass(frozen=True)
class LearnedLexicon:
    """Words found almost exclusively in toxic texts, and prefixes overrepresented in them."""

    words: list[str]
    stems: list[str]


def _log_odds(counts: np.ndarray, lift: float) -> np.ndarray:
    """Return the log-likelihood ratio of each term's class counts under ``lift`` versus no lift."""
    n_clean, n_toxic = counts
    toxic_rate = (n_toxic.sum() + 1) / (counts.sum() + 2)
    return n_toxic * np.log(lift) - (n_clean + n_toxic) * np.log1p(
        toxic_rate * (lift - 1)
    )


def _distinct_term_text_pairs(
    term_ids: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pair_keys = term_ids.astype(np.int64) << 32 | text_ids
    pair_keys.sort()
    pair_keys = pair_keys[run_offsets(pair_keys)[:-1]]
    return (pair_keys >> 32).astype(np.int32), pair_keys.astype(np.int32)


def _word_occurrences(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the normalised vocabulary and parallel arrays of distinct (word, text) index pairs."""
    word_chunks, text_id_chunks = [], []
    for rows in list(text_chunks(texts)) or [slice(0, 0)]:
        words = split_words(texts[rows])
        vocabulary, vocab_ids = words.vocabulary()
        encoded = normalise_words(vocabulary)[0].dictionary_encode()
        word_ids, text_ids = _distinct_term_text_pairs(
            encoded.indices.to_numpy()[vocab_ids], segment_ids(words.offsets)
        )
        word_chunks.append(pa.DictionaryArray.from_arrays(word_ids, encoded.dictionary))
        text_id_chunks.append(text_ids + rows.start)
    merged = pa.chunked_array(word_chunks).combine_chunks()
    return merged.dictionary, merged.indices.to_numpy(), np.concatenate(text_id_chunks)


def learn_lexicons(
    texts: pa.Array, is_toxic: np.ndarray, folds: np.ndarray, n_folds: int
) -> list[LearnedLexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon learned from all texts.

    Each distinct word is counted once per text. In a large vocabulary some words look toxic by
    chance, so a term's odds must exceed the vocabulary size. A word with a toxic stem has a lower
    threshold: its log odds only need to exceed 1.
    """
    vocabulary, word_ids, text_ids = _word_occurrences(texts)
    threshold = np.log(len(vocabulary) + 1)

    def count_out_of_fold(
        term_ids: np.ndarray, text_ids: np.ndarray, n_terms: int
    ) -> np.ndarray:
        counts = np.zeros((n_folds + 1) * 2 * n_terms, np.int32)
        np.add.at(
            counts, (2 * folds + is_toxic)[text_ids] * n_terms + term_ids, np.int32(1)
        )
        counts = counts.reshape(n_folds + 1, 2, n_terms)
        return counts.sum(axis=0, dtype=np.int32) - counts

    stems_by_fold = [[] for _ in range(n_folds + 1)]
    for length in _STEM_LENGTHS:
        encoded_stems = _stems(vocabulary, length).dictionary_encode()
        stem_ids = encoded_stems.indices.to_numpy()[word_ids]
        terms = encoded_stems.dictionary
        term_freqs = count_out_of_fold(stem_ids, text_ids, len(terms))
        doc_freqs = count_out_of_fold(
            *_distinct_term_text_pairs(stem_ids, text_ids), len(terms)
        )
        is_shared_stem = np.bincount(encoded_stems.indices, minlength=len(terms)) > 1
        for stems, counts, (_, n_toxic_texts) in zip(
            stems_by_fold, term_freqs, doc_freqs
        ):
            is_toxic_stem = (_log_odds(counts, _STEM_LIFT) > threshold) & (
                n_toxic_texts >= _MIN_TEXTS
            )
            stems += terms.filter(is_shared_stem & is_toxic_stem).to_pylist()

    lexicons = []
    for stems, counts in zip(
        stems_by_fold, count_out_of_fold(word_ids, text_ids, len(vocabulary))
    ):
        is_toxic_word = _log_odds(counts, _WORD_LIFT) > np.where(
            has_stem(vocabulary, stems), 1, threshold
        )
        lexicons.append(
            LearnedLexicon(vocabulary.filter(is_toxic_word).to_pylist(), stems)
        )
    return lexicons
