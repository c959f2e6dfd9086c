import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from roamledger.llm.sentence_pieces import (
    PieceModel,
    Segmenter,
    decode_pieces,
    encode_pieces,
)
from roamledger.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose
from tests.support.compare import assert_same_rows, collect_rows, values

MODEL_PATH = resolve_vocabulary_path("piece_bpe_32k.model")
LIBRARY = SentencePieceProcessor(model_file=MODEL_PATH)
MODEL = PieceModel(MODEL_PATH)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("    \n\t.-=*etaoinhé1▁漢ꙮ", max_size=60) | st.text(max_size=12),
        max_size=8,
    )
)
def test_encode_and_decode_match_sentencepiece(texts):
    ids = MODEL.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [LIBRARY.encode(text) for text in texts]
    assert MODEL.decode(ids) == [LIBRARY.decode(LIBRARY.encode(text)) for text in texts]


def enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for length in range(1, len(word) + 1):
        if word[:length] in pieces:
            yield from (
                [word[:length], *rest]
                for rest in enumerate_segmentations(word[length:], pieces)
            )


@pytest.mark.parametrize("seed", range(5))
def test_unigram_selects_highest_scoring_segmentation(seed):
    rng = random.Random(seed)
    words = sorted(
        {"".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(300)}
    )
    scores = {
        piece: -10 * rng.random()
        for piece in [*"abc", *(word[:4] for word in rng.sample(words, 40))]
    }
    for word, pieces in zip(
        words, Segmenter(scores, by_merges=False).segment(words), strict=True
    ):
        best_score = max(
            sum(map(scores.get, split))
            for split in enumerate_segmentations(word, scores)
        )
        assert "".join(pieces) == word and sum(
            map(scores.get, pieces)
        ) == pytest.approx(best_score)


def test_each_trie_node_is_scored_once(monkeypatch):
    calls, original_step = [], Segmenter._score_step
    monkeypatch.setattr(
        Segmenter, "_score_step", lambda *args: calls.append(1) or original_step(*args)
    )
    words = [" pack", " packed", " packing", " page"]
    list(Segmenter({" pa": -1.5}, by_merges=False).segment(words))
    assert len(calls) == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


def test_encode_decode_round_trip_preserves_documents(spark):
    rows = (
        [(doc_id, prose(random.Random(doc_id), 100)) for doc_id in range(50)]
        + make_edge_case_rows()
        + [(99, " " * 70)]
    )
    encoded_df = encode_pieces(make_documents_df(spark, rows), MODEL_PATH)
    expected = (
        dict(doc_id=doc_id, ids=LIBRARY.encode(text or ""), text=text or "")
        for doc_id, text in rows
    )
    assert_same_rows(
        decode_pieces(encoded_df, MODEL_PATH, keep=["doc_id", "ids"]), expected
    )


def test_verify_flags_round_trip_mismatch(spark):
    encoded_df = encode_pieces(
        make_documents_df(spark, [(1, " two  blanks"), (2, None), (3, "a▁mark")]),
        MODEL_PATH,
        verify=True,
    )
    assert values(encoded_df, "doc_id", "round_trip") == [
        (1, True),
        (2, True),
        (3, False),
    ]


def test_decode_skips_nulls_and_control_ids(spark):
    word_ids = LIBRARY.encode("word")
    rows = [(1, None, "x"), (2, [1, None, *word_ids, 2], "x")]
    encoded_df = spark.createDataFrame(
        rows, "doc_id long, ids array<long>, text string"
    )
    assert values(decode_pieces(encoded_df, MODEL_PATH), "doc_id", "text") == [
        (1, ""),
        (2, "word"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            decode_pieces(
                encode_pieces(make_documents_df(spark, []), MODEL_PATH), MODEL_PATH
            )
        )
        == []
    )
