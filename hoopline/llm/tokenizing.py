"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import codecs
import os
import struct
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from hoopline.llm.ragged import offsets_from_lengths
from hoopline.llm.words import (
    alphanumeric,
    between,
    strings_from_buffers,
    strings_to_buffers,
)

ID_BYTES = 4

_DEFAULT_FILE = "byte_bpe_50k.json"
_MAX_CACHE_BYTES = 32 * 1024 * 1024
_TOKEN_CACHE_SCHEMA = pa.schema({"chunk": pa.large_string(), "ids": pa.large_binary()})
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_NON_SPACE_LEAD_BYTE = np.array(
    [byte > 0x20 and byte not in _WHITESPACE_LEAD_BYTES for byte in range(256)]
)
# Byte-level models map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)
# A space followed by Latin, Greek or Cyrillic letters that are stable across Unicode versions.
_SIMPLE_WORD_PATTERN = r"\A [A-Za-zÀ-ÖØ-öø-ſΑ-ΡΣ-ώЀ-џ]+\z"
_WORDS_PER_BATCH = 64


def read_tokenizer_json(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the byte-level BPE one in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)).read_text(
        "utf-8"
    )


def _cuts_at_words(tokenizer: Tokenizer) -> bool:
    """Return True if no token or preprocessing step can cross a word boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and isinstance(model, BPE)
        and not (
            model.ignore_merges
            or model.end_of_word_suffix
            or model.continuing_subword_prefix
        )
    )


class CachingEncoder:
    """An encoder that caches recently seen words and returns the same ids as ``tokenizers``.

    The byte-level regex always splits before a word's leading space, and between a letter and
    ASCII punctuation. The resulting *chunks* can be encoded independently. With other tokenizer
    types, or if a text contains a special token, the whole text is one chunk.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._bare = Tokenizer(tokenizer.model)
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._cuts_at_words = _cuts_at_words(tokenizer)
        self._known = _TOKEN_CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids packed as little-endian uint32, or empty bytes for null."""
        data, offsets = strings_to_buffers(texts.fill_null(""))
        chunk_offsets = self._cuts(data, offsets)
        chunks = strings_from_buffers(data, chunk_offsets).dictionary_encode()
        ids = self._look_up(chunks.dictionary).take(chunks.indices)
        id_bytes, id_offsets = strings_to_buffers(ids.view(pa.large_string()))
        bounds = id_offsets[np.searchsorted(chunk_offsets, offsets)]
        return [id_bytes[start:end].tobytes() for start, end in zip(bounds, bounds[1:])]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_at_words:
            is_boundary[:-2] = (data[:-1] == ord(" ")) & _IS_NON_SPACE_LEAD_BYTE.take(
                data[1:]
            )
            is_boundary[1:-1] |= between(data[:-1] | 0x20, "a", "z") & ~alphanumeric(
                data[1:]
            )
            content = data.tobytes()
            for start, end in zip(offsets, offsets[1:]):
                if any(
                    content.find(token.encode(), start, end) >= 0
                    for token in self._specials
                ):
                    is_boundary[start:end] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, unique_chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids. The cache uses Arrow, at a third of a dict's memory."""
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._known = _TOKEN_CACHE_SCHEMA.empty_table()
        indices = pc.index_in(self._known["chunk"], unique_chunks)
        hits = indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(indices.is_valid())
        misses = np.setdiff1d(np.arange(len(unique_chunks)), hits, assume_unique=True)
        is_word = np.array(
            pc.match_substring_regex(unique_chunks.take(misses), _SIMPLE_WORD_PATTERN)
        )
        word_misses = misses[is_word]
        other_misses = misses[~is_word]
        new_ids = [
            self._encode_words(unique_chunks.take(word_misses)),
            self._encode_each(unique_chunks.take(other_misses)),
        ]
        new_entries = [
            unique_chunks.take(np.append(word_misses, other_misses)),
            pa.concat_arrays(new_ids),
        ]
        self._known = pa.concat_tables(
            [self._known, pa.table(new_entries, schema=_TOKEN_CACHE_SCHEMA)]
        )
        order = np.argsort(np.concatenate([hits, word_misses, other_misses]))
        return pa.concat_arrays([*cached_ids.chunks, *new_ids]).take(order)

    def _encode_each(self, chunks: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            chunks.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [pack_ids(encoding.ids) for encoding in encodings], pa.large_binary()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode simple words in concatenated batches, since they need no pre-tokenization.

        The result is exact unless a token spans two words, in which case each is encoded separately.
        """
        if not self._cuts_at_words:
            return self._encode_each(words)
        data, offsets = strings_to_buffers(words)
        byte_level_text, _ = codecs.charmap_decode(data, "strict", _BYTE_LEVEL_ALPHABET)
        bounds = [*offsets[:-1:_WORDS_PER_BATCH], offsets[-1]]
        encodings = self._bare.encode_batch_fast(
            [byte_level_text[start:end] for start, end in zip(bounds, bounds[1:])]
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        token_offsets = offsets_from_lengths(self._token_bytes[ids])
        token_indices = np.searchsorted(token_offsets, offsets)
        if not np.array_equal(token_offsets.take(token_indices, mode="clip"), offsets):
            return self._encode_each(words)
        return strings_from_buffers(ids.view(np.uint8), ID_BYTES * token_indices).view(
            pa.large_binary()
        )


def pack_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian uint32."""
    return struct.pack(f"<{len(ids)}I", *ids)
