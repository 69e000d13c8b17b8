"""Recompression (Jeż, 2015): parse texts so that identical passages share interior symbols.

Parsing starts with one symbol per word. Each round compresses runs of the same symbol, then pairs
of a "left" symbol followed by a "right" symbol. A symbol's name is a hash of its content, and one
bit of that hash determines its side, so all tasks assign the same names without a shared dictionary.

The parse at the boundaries of a passage depends on the surrounding text. Each symbol therefore
tracks its context, the range of words that determines it: the same context yields the same symbol.
"""

import math
from dataclasses import dataclass

import numpy as np

from hoopline.llm.ragged import SpanHasher, mix64, concat_ranges, run_offsets
from hoopline.llm.words import Words

_UNDECIDED_SHARE = 0.4
_ANCHOR_SHARE = 0.3
_NUMBER_MASK = 2**32 - 1
_NO_RANK = 2**63 - 1


@dataclass(frozen=True)
class Symbols:
    """A parse in which symbol ``i`` covers the word range ``[offsets[i], offsets[i + 1])``.

    The symbol is fully determined by its context, the words ``[decided_from[i], decided_to[i])``.
    """

    names: np.ndarray
    offsets: np.ndarray
    decided_from: np.ndarray
    decided_to: np.ndarray

    @classmethod
    def of(cls, word_hashes: np.ndarray) -> "Symbols":
        """Create the initial parse, with one symbol per word."""
        offsets = np.arange(len(word_hashes) + 1, dtype=np.int32)
        return cls(word_hashes, offsets, offsets[:-1], offsets[1:])

    def name_runs(self) -> "Symbols":
        """Merge each run into one symbol. Its context includes both neighbours, which delimit it."""
        group_offsets = run_offsets(self.names)
        return self._merge(
            group_offsets,
            mix64(self.names[group_offsets[:-1]], np.diff(group_offsets)),
            True,
            True,
        )

    def name_pairs(self) -> "Symbols":
        """Merge each adjacent left-right pair into one symbol.

        The context of an unpaired symbol includes the neighbour it could have paired with.
        """
        is_left = self.names.view(np.int64) < 0
        is_boundary = np.ones(len(self.names) + 1, bool)
        is_boundary[1:-1] = ~is_left[:-1] | is_left[1:]
        group_offsets = np.flatnonzero(is_boundary)
        first = group_offsets[:-1]
        last = group_offsets[1:] - 1
        names = mix64(self.names[first], self.names[last])
        return self._merge(group_offsets, names, ~is_left[first], is_left[last])

    def _merge(
        self,
        group_offsets: np.ndarray,
        names: np.ndarray,
        extend_left: np.ndarray | bool,
        extend_right: np.ndarray | bool,
    ) -> "Symbols":
        decided_from = np.append(np.int32(-1), self.decided_from)[
            group_offsets[:-1] + 1 - extend_left
        ]
        decided_to = np.append(self.decided_to, self.offsets[-1] + 1)[
            group_offsets[1:] - 1 + extend_right
        ]
        return Symbols(names, self.offsets[group_offsets], decided_from, decided_to)


def recompress(word_hashes: np.ndarray, n_rounds: int) -> Symbols:
    """Return the parse after ``n_rounds`` rounds of run and pair compression."""
    symbols = Symbols.of(word_hashes)
    for _ in range(n_rounds):
        symbols = symbols.name_runs().name_pairs()
    return symbols


def _rounds_for(window: int) -> int:
    """Return how many rounds keep most of a window's parse independent of the surrounding text.

    On average, each round makes three more boundary symbols depend on the surrounding text and
    makes symbols a third longer. After r rounds this affects 9 * ((4/3) ** r - 1) words.
    """
    return int(math.log(1 + _UNDECIDED_SHARE * window / 9, 4 / 3))


def find_anchors(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign an anchor to each sliding window of words, so that identical windows share one.

    A candidate anchor hashes the fewest consecutive final-round symbols that span 30% of a window,
    which makes chance matches rare. Each window selects the minimum hash among the candidates whose
    context it contains. The few windows with no candidate fall back to a hash of the whole window.

    Returns the hash, the first window start and the window count for each occurrence of a selected
    anchor.
    """
    word_hashes = words.hashes()
    starts = words.window_starts(window)
    symbols = recompress(word_hashes, _rounds_for(window))
    span_ends = np.searchsorted(
        symbols.offsets, symbols.offsets + math.ceil(_ANCHOR_SHARE * window)
    )
    span_starts = np.flatnonzero(span_ends < len(symbols.offsets))
    span_ends = span_ends[span_starts]
    candidate_hashes = mix64(SpanHasher(symbols.names)(span_starts, span_ends))

    first_window = np.maximum(symbols.decided_to[span_ends - 1] - window, 0)
    n_windows = np.maximum(symbols.decided_from[span_starts] - first_window + 1, 0)
    # Pack the candidate index into the low bits to break ties in favour of the leftmost one.
    ranks = candidate_hashes.view(np.int64) & ~_NUMBER_MASK | np.arange(
        len(candidate_hashes)
    )
    min_ranks = np.full(len(words), _NO_RANK)
    np.minimum.at(
        min_ranks, concat_ranges(first_window, n_windows), np.repeat(ranks, n_windows)
    )

    selected = min_ranks[starts] & _NUMBER_MASK
    unanchored = np.flatnonzero(min_ranks[starts] == _NO_RANK)
    selected[unanchored] = len(candidate_hashes) + np.arange(len(unanchored))
    hashes = np.append(
        candidate_hashes,
        SpanHasher(word_hashes)(starts[unanchored], starts[unanchored] + window),
    )
    offsets = run_offsets(selected)
    return hashes[selected[offsets[:-1]]], starts[offsets[:-1]], np.diff(offsets)
