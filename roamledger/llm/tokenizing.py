"""Tokenization with a ``tokenizers`` vocabulary file, cached so each distinct word is encoded once per worker."""

import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from roamledger.llm.words import as_bytes, split_at_offsets, hash_word_ends

ID_LISTS = pa.list_(pa.int32())

_CACHE_BYTES = 48 * 1024**2
_INDEX_BITS = 22
_INDEX_PROBES = 4
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")
_IS_BREAK = bytes(byte in b" \n.,;:!?" for byte in range(256))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Covers every split rule in ``pretokenize``, plus positions where it must not split.
_PROBE_TEXT = (
    "One of the McCafés, it's said: no. 12!\nÉté  ends;\n\n so?! e.g. x\u00a0 y\n"
)


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))


class WordCache:
    """A cache of token IDs by word, cleared when it exceeds ``capacity`` bytes.

    A hash index keeps lookup cost independent of cache size. Every hit is verified by comparing bytes,
    and a word evicted from the index is re-encoded.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.Array],
        capacity: int = _CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array([], ID_LISTS)
        self._index = np.full(2**_INDEX_BITS + _INDEX_PROBES, -1, np.int32)

    def _find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache slot (-1 on a miss) and the hash bucket where linear probing stopped."""
        buckets = (hash_word_ends(words) >> np.uint64(64 - _INDEX_BITS)).astype(
            np.int64
        )
        slots = np.full(len(words), -1)
        pending = np.arange(len(words))
        for _ in range(_INDEX_PROBES):
            pending = pending[self._index[buckets[pending]] >= 0]
            candidate_slots = self._index[buckets[pending]]
            is_hit = pc.equal(
                self._words.take(candidate_slots), words.take(pending)
            ).to_numpy(zero_copy_only=False)
            slots[pending[is_hit]] = candidate_slots[is_hit]
            pending = pending[~is_hit]
            buckets[pending] += 1
        return slots, buckets

    def encode(self, words: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Return one list of token IDs per text, where text ``i`` consists of ``words[offsets[i]:offsets[i + 1]]``."""
        if self._words.nbytes + self._ids.nbytes > self._capacity:
            self._forget()
        dict_encoded = words.dictionary_encode()
        slots, buckets = self._find(dict_encoded.dictionary)
        misses = np.flatnonzero(slots < 0)
        if len(misses):
            slots[misses] = self._index[buckets[misses]] = len(self._words) + np.arange(
                len(misses)
            )
            new_words = dict_encoded.dictionary.take(misses)
            new_ids = self._encode_words(
                new_words.to_numpy(zero_copy_only=False).tolist()
            )
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, new_ids])
        ids_per_word = self._ids.take(slots).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(offsets), ids_per_word.values
        )


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries used by word-based tokenizers; return the words and each text's offsets into them.

    Splits occur before a space or newline not preceded by whitespace, between a letter and punctuation, and
    between a single newline and a letter. No split is made after a character that might be Unicode whitespace.
    """
    data, text_offsets = as_bytes(texts)
    byte_values = np.frombuffer(data, np.uint8)
    delimiter_offsets = np.flatnonzero(np.frombuffer(data.translate(_IS_BREAK), bool))
    current, prev1, prev2, prev3 = (
        byte_values.take(delimiter_offsets - lag, mode="clip") for lag in range(4)
    )
    after_letter = _IS_LETTER[prev1] | (
        (prev2 == 0xC3) & (prev1 != 0x97) & (prev1 != 0xB7)
    )
    after_non_whitespace = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    line_starts = delimiter_offsets[(current == 0x0A) & after_non_whitespace] + 1

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[delimiter_offsets] = np.where(
        current <= 0x20, after_non_whitespace, after_letter
    )
    is_boundary[line_starts[_IS_LETTER[byte_values.take(line_starts, mode="clip")]]] = (
        True
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return split_at_offsets(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


class TextEncoder:
    """Produces the same IDs as ``tokenizers`` on full texts, without special tokens, but several times faster.

    Special token strings in the input are treated as ordinary text. Tokenizers that do not work word by word fall
    back to full-text encoding. Broadcast the encoder so each worker reuses its cache across tasks.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache | None:
        cache = WordCache(self._encode_words)
        all_added_tokens_special = all(
            token.special
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        matches_reference = cache.encode(*pretokenize(pa.array([_PROBE_TEXT]))).equals(
            self._encode_whole([_PROBE_TEXT])
        )
        return cache if all_added_tokens_special and matches_reference else None

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table from each plain-word character to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(character: str) -> str:
            normalized = (
                character if normalizer is None else normalizer.normalize_str(character)
            )
            return (
                normalized
                if pre_tokenizer is None
                else "".join(
                    part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)
                )
            )

        return {
            ord(character): preprocess(character) for character in " " + _LATIN_LETTERS
        }

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_whole(self, texts: list[str]) -> pa.Array:
        return pa.array(list(map(self._ids_of, texts)), ID_LISTS)

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode each word. Plain words need no splitting and go directly to the model, which is twice as fast."""
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spellings
        is_plain = _PLAIN_WORD.fullmatch
        ids, offsets = [], [0]
        for word in words:
            ids += (
                [token.id for token in tokenize(word.translate(translation_table))]
                if is_plain(word)
                else self._ids_of(word)
            )
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs with ``end_id`` after each text, and each text's offsets into it."""
        id_lists = (
            self._cache.encode(*pretokenize(texts))
            if self._cache
            else self._encode_whole(texts.to_pylist())
        )
        offsets = id_lists.offsets.to_numpy()
        return np.insert(
            id_lists.values.to_numpy(), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))
