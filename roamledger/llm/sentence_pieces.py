"""SentencePiece encoding (shared-prefix Viterbi) and decoding.

Each task sorts its distinct words, including their whitespace markers. Sorted order is a depth-first traversal of
their trie, so the forward pass for each word reuses the states of the prefix it shares with the previous word.

For a unigram model, the best path maximizes the sum of scores. BPE scores are merge ranks and are not additive,
so a piece may follow another only if applying BPE to their concatenation yields the same two pieces. Exactly one
path satisfies this, and it equals the BPE encoding of the whole word (Berglund and van der Merwe, 2023).
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from roamledger.llm.tasks import map_texts
from roamledger.llm.tokenizing import ID_LISTS, WordCache
from roamledger.llm.words import as_bytes, split_at_offsets
from roamledger.session import distribute_package

# SentencePiece's whitespace marker. Replaced internally with a space, which takes only one byte.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10
_DECODE_BATCH_SIZE = 512


class Segmenter:
    """Viterbi search over the lattice of pieces in ``scores``. Any single character is also a valid piece."""

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self._scores = scores
        self._unknown_score = min(scores.values(), default=0) - _UNKNOWN_PENALTY
        self._step = self._merge_step if by_merges else self._score_step
        self._stay_apart = lru_cache(maxsize=2**18)(self._merging_keeps)
        self._advance = lru_cache(maxsize=2**17)(self._matches_after)
        self._beginnings = {
            piece[:length] for piece in scores for length in range(1, len(piece) + 1)
        }

    def _matches_after(self, text: str) -> tuple[str, list[str]]:
        """Return the longest suffix of ``text`` that is a piece prefix, and all pieces ending there, longest first."""
        suffixes = [
            text[start:]
            for start in range(len(text) - 1)
            if text[start:] in self._beginnings
        ]
        return [*suffixes, text[-1]][0], [
            *(suffix for suffix in suffixes if suffix in self._scores),
            text[-1],
        ]

    def _merging_keeps(self, left: str, right: str) -> bool:
        """Return whether BPE on ``left + right`` yields exactly these pieces (best pair first, leftmost on ties)."""
        symbols = list(left + right)
        while len(symbols) > 1:
            pair_scores = [
                self._scores.get(first + second, -math.inf)
                for first, second in pairwise(symbols)
            ]
            if (best_score := max(pair_scores)) == -math.inf:
                break
            index = pair_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])

    def _merge_step(self, states: list[tuple], pieces: list[str]) -> tuple[str, float]:
        for piece in pieces[:-1]:
            if self._stay_apart(states[-len(piece)][0], piece):
                return piece, 0.0
        return pieces[-1], 0.0

    def _score_step(self, states: list[tuple], pieces: list[str]) -> tuple[str, float]:
        paths = (
            (
                piece,
                states[-len(piece)][1] + self._scores.get(piece, self._unknown_score),
            )
            for piece in pieces
        )
        return max(paths, key=lambda path: path[1])

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word, breaking score ties in favor of the longer last piece.

        ``states`` is the path from the trie root to the current node. For each character it holds the last piece of
        the best path ending there, its forward score, and the suffix that may still extend into a piece.
        """
        states, prev_word = [("", 0.0, "")], ""
        for word in sorted_words:
            prefix_length = 0
            for prev_char, curr_char in zip(prev_word, word):
                if prev_char != curr_char:
                    break
                prefix_length += 1
            del states[prefix_length + 1 :]
            suffix = states[-1][2]
            for character in word[prefix_length:]:
                suffix, candidates = self._advance(suffix + character)
                states.append((*self._step(states, candidates), suffix))
            pieces, end, prev_word = [], len(word), word
            while end:
                pieces.append(states[end][0])
                end -= len(pieces[-1])
            yield pieces[::-1]


class PieceModel:
    """A SentencePiece model. The ``sentencepiece`` library is only used to read the vocabulary and normalize text.

    Out-of-vocabulary characters use byte fallback, or a single unknown ID if the model has no byte pieces.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_bytes()

    @cached_property
    def _reader(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    @cached_property
    def _ids(self) -> dict[str, int]:
        processor = self._reader
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        regular_ids = (
            token_id
            for token_id in range(len(processor))
            if not any(check(token_id) for check in special_checks)
        )
        return {
            processor.id_to_piece(token_id).replace(_SPACE_MARKER, " "): token_id
            for token_id in regular_ids
        }

    @cached_property
    def _segmenter(self) -> Segmenter:
        scores = {
            piece: self._reader.get_score(token_id)
            for piece, token_id in self._ids.items()
        }
        return Segmenter(
            scores, by_merges=all(score.is_integer() for score in scores.values())
        )

    @cached_property
    def _may_cut(self) -> np.ndarray:
        """Word boundary lookup by byte pair: true if the second byte starts a character and no piece has the pair."""
        table = np.ones((256, 256), bool)
        table[:, 0x80:0xC0] = False
        for piece in self._ids:
            for left_byte, right_byte in pairwise(piece.encode()):
                table[left_byte, right_byte] = False
        return table.ravel()

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _spellings(self) -> pa.Array:
        def decode_token(token_id: int) -> bytes:
            piece = self._reader.id_to_piece(token_id)
            if self._reader.is_byte(token_id):
                return bytes([int(piece[1:-1], 16)])
            is_special = self._reader.is_control(token_id) or self._reader.is_unknown(
                token_id
            )
            return (
                self._reader.decode([token_id])
                if is_special
                else piece.replace(_SPACE_MARKER, " ")
            ).encode()

        return pa.array(map(decode_token, range(len(self._reader))), pa.large_binary())

    def _ids_of(self, piece: str) -> list[int]:
        if piece in self._ids:
            return [self._ids[piece]]
        ids = self._reader.piece_to_id([f"<0x{byte:02X}>" for byte in piece.encode()])
        return ids if self._reader.is_byte(ids[0]) else [self._reader.unk_id()]

    def _encode_words(self, words: list[str]) -> pa.Array:
        sort_order = sorted(range(len(words)), key=words.__getitem__)
        vocabulary, encoded = self._ids, []
        for pieces in self._segmenter.segment(map(words.__getitem__, sort_order)):
            ids = list(map(vocabulary.get, pieces))
            if None in ids:
                ids = [token_id for piece in pieces for token_id in self._ids_of(piece)]
            encoded.append(ids)
        return pa.array(encoded, ID_LISTS).take(np.argsort(sort_order))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        normalized = pa.array(
            map(self._reader.normalize, texts.to_pylist()), pa.large_string()
        )
        data, text_offsets = as_bytes(
            pc.replace_substring(normalized, _SPACE_MARKER, " ")
        )
        byte_values = np.frombuffer(data, np.uint8).astype(np.uint16)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[byte_values[:-1] << 8 | byte_values[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return self._cache.encode(
            split_at_offsets(data, word_offsets),
            np.searchsorted(word_offsets, text_offsets),
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token IDs, stripping the leading whitespace marker added during encoding."""
        data, piece_offsets = as_bytes(self._spellings.take(id_lists.flatten()))
        list_offsets = id_lists.offsets.to_numpy()
        dummy_prefix = (
            b" " if self._reader.normalize("a").startswith(_SPACE_MARKER) else b""
        )
        spans = pairwise(piece_offsets[list_offsets - list_offsets[0]])
        return [
            data[start:end].removeprefix(dummy_prefix).decode(errors="replace")
            for start, end in spans
        ]


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    keep: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns and each text's token ``ids``, which are empty for null or empty text.

    With ``verify``, the same task also decodes the IDs, and ``round_trip`` indicates whether they reproduce the text.
    """
    model = docs.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = model.value.encode(texts)
        return (
            [ids, pc.equal(pa.array(model.value.decode(ids), texts.type), texts)]
            if verify
            else [ids]
        )

    return map_texts(
        docs,
        encode,
        "ids array<int>, round_trip boolean" if verify else "ids array<int>",
        keep,
    )


def decode_pieces(
    encoded_df: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the ``text`` decoded from ``ids``, replacing any existing ``text`` column.

    Null lists, null IDs and control IDs decode to empty strings; an out-of-range ID fails the job. The result is
    the original text as normalized by the model, with the whitespace marker U+2581 replaced by a space.
    """
    distribute_package(encoded_df.sparkSession)
    model = encoded_df.sparkSession.sparkContext.broadcast(PieceModel(model_path))
    passthrough_names = [name for name in keep if name.lower() != "text"]
    input_df = encoded_df.select(
        *(name for name in passthrough_names if name != "ids"),
        col("ids").cast("array<int>"),
    )
    schema = StructType(
        [
            *(input_df.schema[name] for name in passthrough_names),
            StructField("text", StringType()),
        ]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _DECODE_BATCH_SIZE):
                chunk = batch.slice(start, _DECODE_BATCH_SIZE)
                yield chunk.select(passthrough_names).append_column(
                    "text", pa.array(model.value.decode(chunk["ids"]), pa.string())
                )

    return input_df.mapInArrow(decode, schema)
