"""Extraction of candidate PII tokens as a graph for the skip-chain CRF.

A token becomes a node if there is evidence that it is PII, such as a preceding title, or if it is
adjacent to or repeats such a token. All other tokens are treated as non-PII to keep the graph small.
"""

from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoopline.llm.pii_patterns import is_card_number
from hoopline.llm.ragged import coverage_mask, segment_ids, segment_sums
from hoopline.llm.skip_chain import CHAIN, SKIP, Graph
from hoopline.llm.words import Words, alphanumeric, between, strings_to_buffers

# Cue words by category. A cue provides evidence about an adjacent token or about itself.
CUES = {
    "title": "dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra",
    "greeting": "bonjour cheers dear hallo hello hi hola regards sincerely thanks",
    "naming": "author called contact name named patient signed",
    "secret": "access_token api_key apikey bearer key passwd password pwd secret token",
    "account": "handle login nickname user username",
    "number": "account call fax iban mobile passport phone ssn tel",
    "speech": "asked replied said says told wrote",
    "filler": "id is no number was",
    "generic": (
        "a all an and customer everyone friends he i it madam she sir team that the there they "
        "this us we who world you"
    ),
    "given": (
        "ahmed alice ana anna carlos david elizabeth emma fatima hans james jane jean jennifer "
        "john josé juan laura linda maria marie mary michael mohammed paul peter pierre robert "
        "sarah sofia susan thomas william"
    ),
}
_Cue = IntEnum("_Cue", ["NONE", *map(str.upper, CUES)], start=0)
_CUE_OF = {
    word: _Cue[role.upper()] for role, words in CUES.items() for word in words.split()
}
_LEADING_CUES = (
    _Cue.TITLE,
    _Cue.GREETING,
    _Cue.NAMING,
    _Cue.SECRET,
    _Cue.ACCOUNT,
    _Cue.NUMBER,
)

_Shape = IntEnum("_Shape", "LOWER TITLE UPPER FIGURE NUMBER CARD MIXED RANDOM", start=0)
_Gap = IntEnum("_Gap", "SPACE OTHER STOP ASSIGNMENT LINE", start=0)
_Place = IntEnum("_Place", "FIRST REPEATED COMMON MAILBOX ALIAS BESIDE", start=0)

_GAP_OF_BYTE = np.full(256, _Gap.OTHER, np.int8)
_GAP_OF_BYTE[list(b" ")] = _Gap.SPACE
_GAP_OF_BYTE[list(b".!?")] = _Gap.STOP
_GAP_OF_BYTE[list(b":=")] = _Gap.ASSIGNMENT
_GAP_OF_BYTE[list(b"\n")] = _Gap.LINE

_N_VALUES = max(len(_Cue), len(_Shape))
_TEMPLATES = (
    ("shape", "before"),
    ("shape", "own"),
    ("shape", "after"),
    ("shape", "gap"),
    ("shape", "place"),
    ("gap", "before"),
)
N_FEATURES = len(_TEMPLATES) * _N_VALUES**2

_MAX_NAME_TOKENS = 3
_MIN_NUMBER_DIGITS = 6
_MIN_RANDOM_BYTES = 20


@dataclass(frozen=True)
class Mentions:
    """A mention graph with the source ``text`` index and character range of each node."""

    graph: Graph
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _is_token_byte(data: np.ndarray) -> np.ndarray:
    """Flag letters, digits, ``_`` and word-internal ``-``, except non-ASCII punctuation blocks."""
    in_token = alphanumeric(data) | (data == ord("_"))
    for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3)):
        in_token[np.flatnonzero(data == lead_byte)[:, None] + np.arange(n_bytes)] = (
            False
        )
    in_token[1:-1] |= (data[1:-1] == ord("-")) & in_token[:-2] & in_token[2:]
    return in_token


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _classify_shapes(vocabulary: pa.Array) -> np.ndarray:
    data, offsets = strings_to_buffers(vocabulary)
    n_digits = segment_sums(between(data, "0", "9"), offsets, np.int64)
    n_bytes = np.diff(offsets)
    is_numeric = n_digits + segment_sums(data == ord("-"), offsets, np.int64) == n_bytes
    is_card = is_numeric & (n_digits >= _MIN_NUMBER_DIGITS)
    is_card[is_card] = [
        is_card_number(token) for token in vocabulary.filter(is_card).to_pylist()
    ]
    rules = {
        _Shape.CARD: is_card,
        _Shape.NUMBER: is_numeric & (n_digits >= _MIN_NUMBER_DIGITS),
        _Shape.FIGURE: is_numeric,
        _Shape.RANDOM: (n_digits > 0) & (n_bytes >= _MIN_RANDOM_BYTES),
        _Shape.MIXED: (n_digits > 0) | segment_sums(data == ord("_"), offsets, bool),
        _Shape.UPPER: _to_numpy_mask(pc.utf8_is_upper(vocabulary)) & (n_bytes > 1),
        _Shape.TITLE: _to_numpy_mask(
            pc.utf8_is_upper(pc.utf8_slice_codeunits(vocabulary, 0, 1))
        ),
    }
    return np.select([*rules.values()], [*rules], _Shape.LOWER).astype(np.int8)


class _TokenFeatures:
    """Local features of each token: word shape, cues and the preceding separator."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words.of(texts, _is_token_byte)
        self.text = segment_ids(words.offsets)
        vocabulary, vocab_ids = words.vocabulary()
        lowercased = pc.utf8_lower(vocabulary)
        self.shape = _classify_shapes(vocabulary)[vocab_ids]
        cue_indices = (
            pc.index_in(lowercased, pa.array(_CUE_OF, lowercased.type))
            .fill_null(-1)
            .to_numpy()
        )
        self.own = np.array([*_CUE_OF.values(), _Cue.NONE], np.int8)[cue_indices][
            vocab_ids
        ]

        gap_offsets = np.column_stack(
            [np.append(0, words.ends)[:-1], words.starts]
        ).ravel()
        self.gap = np.maximum.reduceat(_GAP_OF_BYTE.take(words.data), gap_offsets)[::2]
        is_first_token = np.diff(self.text, prepend=-1) > 0
        self.gap[is_first_token] = _Gap.LINE
        self.after = np.roll(self.own * (self.gap == _Gap.SPACE), -1)
        self.before = np.roll(self.own, 1) * ~is_first_token
        follows_filler = self.before == _Cue.FILLER
        for _ in range(2):
            self.before = np.where(follows_filler, np.roll(self.before, 1), self.before)

        # Group tokens that differ only in case or trailing digits: Smith, SMITH, smith42.
        stems = pc.ascii_rtrim(lowercased, "0123456789_-")
        keys = pc.if_else(
            pc.greater(pc.utf8_length(stems), 3), stems, lowercased
        ).dictionary_encode()
        self.group = self.text * len(keys) + keys.indices.to_numpy()[vocab_ids]

    def in_mailbox(self) -> np.ndarray:
        """Flag email local parts: the last few tokens before ``@``, joined by single symbols."""
        words = self.words
        first = last = np.flatnonzero(words.data[words.ends] == ord("@"))
        for _ in range(_MAX_NAME_TOKENS - 1):
            is_joined = words.starts[first] - words.ends[first - 1] == 1
            first = first - (
                is_joined & np.isin(self.gap[first], (_Gap.STOP, _Gap.OTHER))
            )
        return coverage_mask(len(words), first, last + 1)

    def in_alias(self, in_local_part: np.ndarray) -> np.ndarray:
        """Flag local-part tokens with no adjacent word: ``sales@``, but not ``ada.finch@``."""
        is_word = in_local_part & ~np.isin(self.shape, (_Shape.FIGURE, _Shape.NUMBER))
        follows_word = np.roll(is_word, 1) & (self.gap != _Gap.LINE)
        return (
            in_local_part
            & ~follows_word
            & ~np.roll(is_word & (self.gap != _Gap.LINE), -1)
        )

    def suspects(self) -> np.ndarray:
        """Flag tokens that are PII candidates based on their local features alone."""
        is_plausible_value = (self.shape != _Shape.LOWER) | (
            self.gap == _Gap.ASSIGNMENT
        )
        has_name_cue = (self.own == _Cue.GIVEN) | (self.after == _Cue.SPEECH)
        return (
            np.isin(self.before, _LEADING_CUES) & is_plausible_value
            | has_name_cue & np.isin(self.shape, (_Shape.TITLE, _Shape.UPPER))
            | np.isin(self.shape, (_Shape.CARD, _Shape.RANDOM))
        )

    def with_neighbours(self, mask: np.ndarray) -> np.ndarray:
        """Extend the mask to adjacent capitalised words to cover multi-token names."""
        is_title = self.shape == _Shape.TITLE
        continues_name = is_title & np.roll(is_title, 1) & (self.gap == _Gap.SPACE)
        for _ in range(_MAX_NAME_TOKENS - 1):
            mask = (
                mask
                | np.roll(mask, 1) & continues_name
                | np.roll(mask & continues_name, -1)
            )
        return mask


def find_mentions(texts: pa.Array) -> Mentions:
    """Build the mention graph. Skip edges link a word's first candidate mention to its others."""
    tokens = _TokenFeatures(texts)
    in_local_part = tokens.in_mailbox()
    is_candidate = tokens.with_neighbours(tokens.suspects()) | in_local_part
    matches_candidate = np.isin(tokens.group, tokens.group[is_candidate])
    is_common = matches_candidate & ~is_candidate & (tokens.shape == _Shape.LOWER)
    is_assigned_value = is_candidate & ~in_local_part & (tokens.shape == _Shape.LOWER)
    is_common[is_common] = ~np.isin(
        tokens.group[is_common], tokens.group[is_assigned_value]
    )
    nodes = np.flatnonzero(tokens.with_neighbours(matches_candidate & ~is_common))

    groups = tokens.group[nodes]
    candidates_first = np.argsort(~is_candidate[nodes], kind="stable")
    unique_groups, first_indices = np.unique(
        groups[candidates_first], return_index=True
    )
    anchor_nodes = candidates_first[first_indices][
        np.searchsorted(unique_groups, groups)
    ]
    is_repeat = matches_candidate[nodes] & (anchor_nodes != np.arange(len(nodes)))
    contexts = {
        _Place.ALIAS: tokens.in_alias(in_local_part)[nodes],
        _Place.MAILBOX: in_local_part[nodes],
        _Place.COMMON: np.isin(groups, tokens.group[is_common]),
        _Place.REPEATED: is_repeat,
        _Place.BESIDE: ~matches_candidate[nodes],
    }
    values = {
        name: getattr(tokens, name)[nodes]
        for name in ("shape", "own", "before", "after")
    }
    values |= {
        "gap": tokens.gap[nodes],
        "place": np.select([*contexts.values()], [*contexts]),
    }
    features = [
        (template_index * _N_VALUES + values[a].astype(np.int64)) * _N_VALUES
        + values[b]
        for template_index, (a, b) in enumerate(_TEMPLATES)
    ]

    chain_heads = np.flatnonzero(
        (np.diff(nodes, prepend=-2) == 1) & (values["gap"] == _Gap.SPACE)
    )
    skip_heads = np.flatnonzero(is_repeat)
    graph = Graph(
        np.column_stack(features),
        tails=np.concatenate([chain_heads - 1, anchor_nodes[skip_heads]]),
        heads=np.concatenate([chain_heads, skip_heads]),
        kinds=np.repeat([CHAIN, SKIP], [len(chain_heads), len(skip_heads)]),
    )
    words, text_ids = tokens.words, tokens.text[nodes]
    byte_offsets = np.stack([words.starts[nodes], words.ends[nodes]])
    return Mentions(graph, text_ids, *words.code_points(text_ids, byte_offsets))
