import json
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roamledger.llm import tasks
from roamledger.llm.tokenizing import (
    ID_LISTS,
    TextEncoder,
    WordCache,
    resolve_vocabulary_path,
)
from roamledger.llm.words import hash_word_ends
from tests.llm.corpus import library_ids, make_edge_case_rows

EDGE_CASE_CHARS = " \n\t\r.,;:!?'-aZsé×÷ß1²\x00\x1c\x7f\x85\xa0\u0301\u1680\u2003\u2028\u202f\u3000…漢😀Σİ"
VOCABULARY_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module", params=VOCABULARY_FILES)
def path_and_encoder(request):
    return resolve_vocabulary_path(request.param), TextEncoder(
        resolve_vocabulary_path(request.param)
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(EDGE_CASE_CHARS, max_size=30) | st.text(max_size=10), max_size=8)
)
def test_cached_word_encoding_matches_full_text_encoding(path_and_encoder, texts):
    path, encoder = path_and_encoder
    assert encode_texts(encoder, texts) == [
        [*library_ids(path, text), 7] for text in texts
    ]


def test_encodes_latin_characters_within_and_before_words(path_and_encoder):
    path, encoder = path_and_encoder
    texts = [
        f"x {char}b a{char}, {char}{char}.\n{char}" for char in map(chr, range(0x180))
    ]
    assert encoder._cache and encode_texts(encoder, texts) == [
        [*library_ids(path, text), 7] for text in texts
    ]


def test_non_word_based_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(resolve_vocabulary_path(VOCABULARY_FILES[0])).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    texts = [text or "" for _, text in make_edge_case_rows(long_words=500)]
    assert encode_texts(TextEncoder(str(path)), texts) == [
        [*library_ids(str(path), text), 7] for text in texts
    ]


@pytest.mark.parametrize(("capacity", "asked_again"), [(10**6, []), (1, ["bb"])])
def test_word_is_encoded_once_while_cache_has_capacity(capacity, asked_again):
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words)
        return pa.array([[len(word)] for word in words], ID_LISTS)

    cache = WordCache(encode_as_lengths, capacity)
    assert cache.encode(
        pa.array(["a", "bb", "a"], pa.large_string()), np.array([0, 2, 3])
    ).to_pylist() == [[1, 2], [1]]
    assert cache.encode(
        pa.array(["bb"], pa.large_string()), np.array([0, 1])
    ).to_pylist() == [[2]]
    assert cache_misses == ["a", "bb", *asked_again]


def test_word_cache_handles_hash_collisions():
    colliding_words = [f"beginning{index:03}and-the-end" for index in range(50)]
    cache = WordCache(
        lambda words: pa.array(
            [[colliding_words.index(word)] for word in words], ID_LISTS
        )
    )
    assert len(set(hash_word_ends(pa.array(colliding_words)))) == 1
    for start in range(10):
        batch = pa.array(colliding_words[start::3], pa.large_string())
        assert cache.encode(batch, np.array([0, len(batch)])).to_pylist() == [
            list(range(start, 50, 3))
        ]


def test_word_hash_is_independent_of_adjacent_words():
    words = [
        "",
        "a",
        "é",
        "seven77",
        "eight888",
        "nine99999",
        "a word of more than sixteen bytes",
    ]
    unbatched_hashes = [hash_word_ends(pa.array([word]))[0] for word in words]
    assert hash_word_ends(pa.array(words)).tolist() == unbatched_hashes and len(
        set(unbatched_hashes)
    ) == len(words)


def test_slice_batches_splits_by_size_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 10)
    texts = ["aaaa", "", "bbbb", "c" * 50, "dd", "ee"]
    slices = tasks.slice_batches(
        iter(
            [
                pa.record_batch({"text": texts}),
                pa.record_batch({"text": pa.array([], pa.string())}),
            ]
        )
    )
    assert [batch["text"].to_pylist() for batch in slices] == [
        texts[:4],
        texts[4:5],
        texts[5:],
    ]
