"""Vectorized word tokenization and n-gram hashing for batches of texts, using flat arrays."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

_LOWER_CASE = bytes(range(256)).lower()


def _build_translation_table(separators: str) -> bytes:
    return bytes(0x20 if chr(byte) in separators else byte for byte in _LOWER_CASE)


# Byte translation tables that lowercase A-Z and replace word separators with spaces.
SPLIT_ON_WHITESPACE = _build_translation_table(string.whitespace)
SPLIT_ON_PUNCTUATION = _build_translation_table(string.whitespace + string.punctuation)

# The odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def as_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as concatenated UTF-8 bytes, with their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Split UTF-8 ``data`` into the strings between consecutive ``offsets``, without copying."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hash_word_ends(words: pa.Array) -> np.ndarray:
    """Compute a cheap hash of each word's length and first and last eight bytes. The high bits are the best mixed."""
    data, offsets = as_bytes(words)
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    starts = offsets[:-1]
    lengths = np.diff(offsets).astype(np.uint64)
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    hashes = lengths
    for positions in (starts, np.maximum(starts, offsets[1:] - 8)):
        hashes = (
            (hashes ^ (hashes >> np.uint64(29)))
            + (uint64_view[positions] << excess_bits >> excess_bits)
        ) * _HASH_MULTIPLIER
    return hashes


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in order. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.codes)) - np.repeat(
            self.bounds[:-1], np.diff(self.bounds)
        )

    def ngram_hashes(self, max_order: int) -> list[np.ndarray]:
        """Return 64-bit hashes of the n-gram ending at each word, for n from 1 to ``max_order``.

        N-grams are truncated at the start of a text.
        """
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        unigram_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]
        text_starts = self.bounds[:-1][np.diff(self.bounds) > 0]
        hashes_by_order = [unigram_hashes]
        while len(hashes_by_order) < max_order:
            prefix_hashes = np.roll(hashes_by_order[-1], 1) * _HASH_MULTIPLIER
            prefix_hashes[text_starts] = 0
            hashes_by_order.append(
                (prefix_hashes ^ (prefix_hashes >> np.uint64(29))) * _HASH_MULTIPLIER
                + unigram_hashes
            )
        return hashes_by_order


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Tokenize texts with ``SPLIT_ON_WHITESPACE``, or with ``SPLIT_ON_PUNCTUATION`` to also split on punctuation.

    Only ASCII separators are recognized, and only A-Z is lowercased.
    """
    data, text_offsets = as_bytes(texts)
    data = data.translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != 0x20
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
    ends = np.flatnonzero(is_word_byte & is_boundary[1:])
    encoded = split_at_offsets(
        data.translate(None, b" "), lengths_to_offsets(ends - starts + 1)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )
