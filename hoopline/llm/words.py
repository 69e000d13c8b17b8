"""Split texts into words, as a column expression or vectorized over an Arrow batch."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hoopline.llm.ragged import mix64, offsets_from_lengths, concat_ranges

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(f"[^{WHITESPACE_CHARS}]+"), 0
    )


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of bytes in the inclusive character range ``low`` to ``high``."""
    return (data >= ord(low)) & (data <= ord(high))


def not_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ~between(data, "\t", "\r")


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII letters or digits, or part of a non-ASCII character."""
    return between(data | 0x20, "a", "z") | between(data, "0", "9") | (data >= 0x80)


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of a string array, which must have no nulls."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from buffers. The inverse of ``strings_to_buffers``."""
    buffers = map(pa.py_buffer, (offsets, data))
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def wrap_strings(strings: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a prefix and suffix to each string, treating nulls as empty strings."""
    prefix, suffix, empty = (
        pa.scalar(value, strings.type) for value in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, strings.fill_null(empty), suffix, empty)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges in one buffer.

    ``data`` holds the newline-terminated texts, indexed by ``text_offsets``. Word indices run
    across the whole batch, and ``offsets`` gives each text's range of them.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_blank,
    ) -> "Words":
        """Split texts into maximal runs of bytes that satisfy ``is_word_byte``."""
        data, text_offsets = strings_to_buffers(wrap_strings(texts, "", "\n"))
        boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def strings(self) -> pa.Array:
        """Return all words as a string array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return strings_from_buffers(self.data, boundaries).take(
            np.arange(0, 2 * len(self), 2)
        )

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and each word's index into them."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, eight bytes at a time."""
        n_lanes = (self.ends - self.starts + 7) >> 3
        lane_indices = concat_ranges(0, n_lanes)
        lane_starts = np.repeat(self.starts, n_lanes) + 8 * lane_indices
        excess_bits = 8 * np.maximum(lane_starts + 8 - np.repeat(self.ends, n_lanes), 0)
        padded = np.append(self.data, np.zeros(8, np.uint8))
        sliding_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lane_hashes = mix64(
            sliding_view[lane_starts] << excess_bits.astype(np.uint64), lane_indices
        )
        return np.diff(
            np.cumsum(lane_hashes)[offsets_from_lengths(n_lanes)[1:] - 1],
            prepend=np.uint64(0),
        )

    def code_points(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert ``byte_offsets`` in the buffer to code point offsets within the given texts."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.text_offsets[text_indices]
        n_continuations = np.searchsorted(
            continuations, byte_offsets
        ) - np.searchsorted(continuations, text_starts)
        return byte_offsets - text_starts - n_continuations
