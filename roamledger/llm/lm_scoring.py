"""Stupid Backoff language model scoring (Brants et al., 2007), implemented with joins.

The model is a hash-partitioned table of n-gram counts, so no task has to load all of it. Documents are exploded
into n-grams and joined to that table, and the per-word log scores are summed. Text is split on ASCII whitespace
and punctuation, with A-Z lowercased.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roamledger.llm.counting import (
    Blocks,
    KeySpace,
    build_count_table,
    explode_keys,
    join_counts,
)
from roamledger.llm.words import SPLIT_ON_PUNCTUATION, TokenizedTexts, split_words

BACKOFF = 0.4


@dataclass(frozen=True)
class NgramCounts:
    """Counts of all n-grams of up to ``order`` words. ``table`` can be saved and loaded like any DataFrame."""

    order: int
    space: KeySpace
    table: DataFrame


def _hash_ngrams(words: TokenizedTexts, order: int) -> np.ndarray:
    """Return the hashes of all unigrams, then all bigrams and so on. N-grams never cross text boundaries."""
    positions = words.places()
    return np.concatenate(
        [
            hashes[positions >= context_length]
            for context_length, hashes in enumerate(words.ngram_hashes(order))
        ]
    )


def _count_ngram_hashes(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes and their counts. Hash 0 is the empty n-gram, counted once per word."""
    words = split_words(texts, SPLIT_ON_PUNCTUATION)
    hashes, counts = np.unique(_hash_ngrams(words, order), return_counts=True)
    return np.insert(hashes, 0, 0), np.insert(counts, 0, len(words.codes))


def _scores(texts: pa.Array, counts: np.ndarray, order: int, leave_out: bool) -> list:
    words = split_words(texts, SPLIT_ON_PUNCTUATION)
    text_indices = words.owners()
    positions = words.places()
    n_words = np.diff(words.bounds)
    remaining_codes = np.unique(_hash_ngrams(words, order), return_inverse=True)[1]

    context_counts = np.maximum(counts[0] - leave_out * n_words, 1)[text_indices]
    ratios = 1 / context_counts
    matched_orders = np.zeros(len(text_indices), np.int64)
    for context_length in range(order):
        has_context = positions >= context_length
        codes, remaining_codes = np.split(
            remaining_codes, [np.count_nonzero(has_context)]
        )
        ngram_counts = np.zeros(len(text_indices), np.int64)
        ngram_counts[has_context] = counts[1:][codes]
        if leave_out:
            _, inverse, in_text_counts = np.unique(
                text_indices[has_context] * len(counts) + codes,
                return_inverse=True,
                return_counts=True,
            )
            ngram_counts[has_context] -= in_text_counts[inverse]
        is_match = (ngram_counts > 0) & (context_counts >= ngram_counts)
        ratios[is_match], matched_orders[is_match] = (
            ngram_counts[is_match] / context_counts[is_match],
            context_length + 1,
        )
        context_counts = np.roll(ngram_counts, 1)

    log_scores = np.log10(ratios) + (
        np.minimum(positions + 1, order) - matched_orders
    ) * math.log10(BACKOFF)
    matches_by_order = np.bincount(
        text_indices * (order + 1) + matched_orders, minlength=len(texts) * (order + 1)
    )
    matches = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * (order + 1), matches_by_order
    )
    return [
        n_words,
        np.bincount(text_indices, log_scores, len(texts)).astype(float),
        matches,
    ]


def _score_blocks(
    blocks: Blocks, keys_df: DataFrame, model: NgramCounts, leave_out: bool
) -> DataFrame:
    score_fn = partial(_scores, order=model.order, leave_out=leave_out)
    output_schema = "n_words long, log10_score double, matches array<long>"
    scores = join_counts(
        blocks, model.space, keys_df, model.table, score_fn, output_schema
    )
    return scores.withColumn(
        "perplexity", expr("pow(10, try_divide(-log10_score, n_words))")
    )


def count_ngrams(corpus: DataFrame, order: int = 3) -> NgramCounts:
    """Count the n-grams of all documents, including duplicate rows."""
    blocks = Blocks.of(corpus)
    key_space = KeySpace.for_corpus(blocks, order)
    return NgramCounts(
        order,
        key_space,
        build_count_table(
            explode_keys(blocks, key_space, partial(_count_ngram_hashes, order=order))
        ),
    )


def score_with_backoff(docs: DataFrame, model: NgramCounts) -> DataFrame:
    """Score documents using the n-gram counts of another corpus.

    A word's score is the count of the longest known n-gram ending in it, divided by the count of that n-gram's
    context and multiplied by ``BACKOFF`` for each context word dropped. An out-of-vocabulary word backs off once
    more, to a count of one. Returns ``doc_id``, ``n_words``, the summed ``log10_score``, ``matches`` (the number of
    words scored at n-gram order 0, 1, ...) and ``perplexity``. A null or wordless text gets a score of 0 and a null
    perplexity. Duplicate rows are scored independently, other columns are ignored, and empty input returns no rows.
    """
    blocks = Blocks.of(docs)
    keys_df = explode_keys(
        blocks, model.space, partial(_count_ngram_hashes, order=model.order)
    )
    return _score_blocks(blocks, keys_df, model, leave_out=False)


def score_leave_one_out(corpus: DataFrame, order: int = 3) -> DataFrame:
    """Score each document as in ``score_with_backoff``, using the counts of all other rows in the same corpus.

    The aggregation and the join reuse one shuffle of the exploded n-grams. N-grams that occur once are pruned from
    the count table, which is safe because no other document looks them up.
    """
    blocks = Blocks.of(corpus)
    key_space = KeySpace.for_corpus(blocks, order)
    keys_df = explode_keys(blocks, key_space, partial(_count_ngram_hashes, order=order))
    return _score_blocks(
        blocks,
        keys_df,
        NgramCounts(order, key_space, build_count_table(keys_df, min_count=2)),
        leave_out=True,
    )
