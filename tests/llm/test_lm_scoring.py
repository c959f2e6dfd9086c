import math
import random
import re
import string
from collections import Counter

import pytest

from roamledger.llm.lm_scoring import (
    score_with_backoff,
    count_ngrams,
    score_leave_one_out,
)
from tests.llm.corpus import make_documents_df, lowered, make_edge_case_rows, prose
from tests.support.compare import assert_same_rows, get_final_plan, collect_rows


def split_words(text):
    return tuple(
        re.findall(
            f"[^{re.escape(string.whitespace + string.punctuation)}]+", lowered(text)
        )
    )


def ngrams(rows, order):
    counts = Counter()
    for _, text in rows:
        words = split_words(text)
        counts[()] += len(words)
        counts.update(
            words[i : i + n]
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
    return counts


def reference_lm_score(row, get_count, order):
    words = split_words(row[1])
    log10_score = 0.0
    matches = [0] * (order + 1)
    for end in range(1, len(words) + 1):
        ngram = words[max(0, end - order) : end]
        backoff_weight = 1.0
        while ngram and not get_count(ngram):
            ngram = ngram[1:]
            backoff_weight = backoff_weight * 0.4
        log10_score += math.log10(
            backoff_weight
            * (
                get_count(ngram) / get_count(ngram[:-1])
                if ngram
                else 1 / max(get_count(()), 1)
            )
        )
        matches[len(ngram)] += 1
    perplexity = 10 ** (-log10_score / len(words)) if words else None
    return dict(
        doc_id=row[0],
        n_words=len(words),
        log10_score=log10_score,
        matches=matches,
        perplexity=perplexity,
    )


def corpus(seed):
    rng = random.Random(seed)
    return [(doc_id, prose(rng, rng.randint(1, 200))) for doc_id in range(150)]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_reference(spark, order):
    rows = corpus(1) + make_edge_case_rows()
    corpus_counts = ngrams(rows, order)

    def score_held_out(row):
        doc_counts = ngrams([row], order)
        return reference_lm_score(
            row, lambda ngram: corpus_counts[ngram] - doc_counts[ngram], order
        )

    assert_same_rows(
        score_leave_one_out(make_documents_df(spark, rows), order),
        map(score_held_out, rows),
    )


@pytest.mark.parametrize("training", [corpus(2), []])
def test_scores_documents_against_separate_training_corpus(spark, training):
    rows = corpus(3) + make_edge_case_rows()
    training_counts = ngrams(training, 3)
    result_df = score_with_backoff(
        make_documents_df(spark, rows), count_ngrams(make_documents_df(spark, training))
    )
    assert_same_rows(
        result_df,
        (reference_lm_score(row, training_counts.__getitem__, 3) for row in rows),
    )


def test_texts_and_ngrams_are_each_shuffled_once(spark, sample_tables):
    plan = get_final_plan(
        score_leave_one_out(spark.read.parquet(f"{sample_tables}/documents.parquet"))
    )
    assert len(set(re.findall(r"ReusedExchange.*plan_id=(\d+)", plan))) == 2


def test_handles_empty_input(spark):
    assert collect_rows(score_leave_one_out(make_documents_df(spark, []))) == []
