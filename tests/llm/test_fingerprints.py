import math
import random
from collections import Counter
from itertools import combinations

import pytest
import regex
from pyspark.sql.functions import avg

from roamledger.llm import fingerprints
from roamledger.llm.fingerprints import (
    compute_imatch_fingerprints,
    build_imatch_lexicon,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    WORDS,
    apply_random_edits,
    make_documents_df,
    make_edge_case_rows,
    prose,
)
from tests.support.compare import assert_same_rows, get_final_plan, collect_rows, values

TEXTS = [prose(random.Random(seed), 300) for seed in range(200)]


def terms(text):
    return frozenset(regex.findall(r"[\p{L}\p{N}]+", (text or "").lower()))


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_imatch_lexicon(make_documents_df(spark, list(enumerate(TEXTS))))


def test_fingerprints_match_iff_terms_in_idf_range_match(spark):
    noisy_texts = [
        " ".join([*TEXTS[i].upper().split()[::-1], f"typo{i}", WORDS[0]])
        for i in range(20)
    ]
    rows = [*enumerate(TEXTS + noisy_texts), *make_edge_case_rows()]
    doc_frequencies = Counter(term for _, text in rows for term in terms(text))
    lexicon_terms = {
        term
        for term, count in doc_frequencies.items()
        if 0.2 <= math.log(len(rows) / count, len(rows)) <= 0.8
    }
    docs_df = make_documents_df(spark, rows)
    result = collect_rows(
        compute_imatch_fingerprints(
            docs_df, build_imatch_lexicon(docs_df), keep=["text"]
        )
    )

    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(set(rows))
    assert all(
        row["n_terms"] == len(terms(row["text"]) & lexicon_terms) for row in result
    )
    term_fingerprints = [
        (terms(row["text"]) & lexicon_terms or terms(row["text"]), row["fingerprint"])
        for row in result
    ]
    assert all(
        (left[0] == right[0]) == (left[1] == right[1])
        for left, right in combinations(term_fingerprints, 2)
    )
    assert len(set(term_fingerprints)) <= len(term_fingerprints) - len(noisy_texts)


def test_similarity_decreases_with_edit_count(spark, lexicon):
    rng = random.Random(1)
    variants = [
        (doc_id, num_edits, apply_random_edits(rng, TEXTS[doc_id], num_edits))
        for doc_id in range(40)
        for num_edits in (0, 8, 150)
    ]
    variants += [(doc_id, 999, TEXTS[-1 - doc_id]) for doc_id in range(40)]
    docs_df = spark.createDataFrame(variants, "doc_id long, edits int, text string")
    fingerprints_df = compute_imatch_fingerprints(
        docs_df, lexicon, keys=["doc_id", "edits"]
    )
    originals_df = fingerprints_df.filter("edits = 0").selectExpr(
        "doc_id", "fingerprint AS original"
    )
    joined_df = fingerprints_df.join(originals_df, "doc_id")
    mean_similarity_df = joined_df.groupBy("edits").agg(
        avg(fingerprint_similarity("original", "fingerprint")).alias("mean")
    )
    identical, lightly_edited, heavily_edited, unrelated = (
        mean for _, mean in values(mean_similarity_df, "edits", "mean")
    )
    assert identical == 1 and 1 > lightly_edited > 0.5 > heavily_edited > 3 * unrelated


def test_shuffle_fallback_matches_broadcast_without_python_udfs(
    spark, lexicon, monkeypatch, settings
):
    docs_df = make_documents_df(spark, list(enumerate(TEXTS)))
    broadcast_rows = collect_rows(compute_imatch_fingerprints(docs_df, lexicon))
    monkeypatch.setattr(fingerprints, "_BROADCAST_TERMS", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )
    shuffled_df = compute_imatch_fingerprints(docs_df, lexicon)
    assert_same_rows(shuffled_df, broadcast_rows)
    assert not regex.search("Broadcast|Python|Arrow", get_final_plan(shuffled_df))


@pytest.mark.parametrize("rows", [[], [(1, "all alone")]])
def test_handles_corpus_too_small_for_lexicon(spark, rows):
    docs_df = make_documents_df(spark, rows)
    assert values(
        compute_imatch_fingerprints(docs_df, build_imatch_lexicon(docs_df)), "n_terms"
    ) == [0] * len(rows)
