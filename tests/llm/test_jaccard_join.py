import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from roamledger.llm.jaccard_join import JaccardJoin
from roamledger.llm.jaccard_prefixes import adaptive_prefix_lengths
from tests.llm.corpus import (
    WORDS,
    apply_random_edits,
    make_documents_df,
    lowered,
    make_edge_case_rows,
    prose,
)
from tests.support.compare import assert_same_rows, collect_rows, values


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1)) if words
    )


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and Fraction(len(left & right), len(left | right)) >= Fraction(
        str(threshold)
    )


def reference_jaccard_join(rows, n, threshold):
    shingle_sets = [shingles(text, n) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if components[i] is not components[j] and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], threshold
        ):
            merged = components[i] | components[j]
            for index in merged:
                components[index] = merged
    for (doc_id, _), doc_shingles, component in zip(rows, shingle_sets, components):
        min_doc_id = min(
            (rows[index][0] for index in component if rows[index][0] is not None),
            default=None,
        )
        yield dict(
            doc_id=doc_id,
            n_shingles=len(doc_shingles),
            component_id=min_doc_id,
            component_size=len(component),
        )


def corpus(seed):
    """Generate near-threshold clusters, a chain of successive edits, shared passages and short, repetitive texts."""
    rng = random.Random(seed)
    texts, shared_passage = [], prose(rng, 70)
    for _ in range(12):
        base_text = prose(rng, rng.choice([20, 60, 200]))
        texts += [
            apply_random_edits(rng, base_text, rng.randint(0, 6))
            for _ in range(rng.randint(1, 12))
        ]
    for _ in range(30):
        texts.append(
            apply_random_edits(
                rng, texts[-1] if len(texts[-1]) > 500 else prose(rng, 150), 2
            )
        )
    texts += [f"{shared_passage} {prose(rng, rng.randint(1, 25))}" for _ in range(40)]
    texts += [" ".join(rng.choices(WORDS[:2], k=rng.randint(1, 30))) for _ in range(80)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("n", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_components_match_brute_force(spark, n, threshold):
    rows = corpus(n) + make_edge_case_rows(long_words=5_000)
    result_df = JaccardJoin(
        make_documents_df(spark, rows), n, threshold, tile=4
    ).components()
    assert_same_rows(result_df, reference_jaccard_join(rows, n, threshold))


def test_links_and_memberships_match_brute_force(spark):
    rows, set_ids = corpus(7), {}
    for doc_id, text in rows:
        set_ids.setdefault(shingles(text, 3), doc_id)
    join = JaccardJoin(make_documents_df(spark, rows), 3, 0.8, tile=4)
    expected = (
        dict(
            set_id=set_ids[left],
            other_set_id=set_ids[right],
            jaccard=len(left & right) / len(left | right),
        )
        for left, right in combinations(set_ids, 2)
        if meets_jaccard_threshold(left, right, 0.8)
    )
    assert_same_rows(join.links(), expected)
    assert values(join.memberships(), "doc_id", "set_id") == [
        (i, set_ids[shingles(text, 3)]) for i, text in rows
    ]


def test_link_counts_match_brute_force(spark):
    rows = corpus(8) + make_edge_case_rows(long_words=2_000)
    shingle_sets = [shingles(text, 3) for _, text in rows]
    expected = (
        dict(
            doc_id=doc_id,
            n_shingles=len(left),
            n_links=sum(
                meets_jaccard_threshold(left, right, 0.8) for right in shingle_sets
            )
            - bool(left),
        )
        for (doc_id, _), left in zip(rows, shingle_sets)
    )
    assert_same_rows(
        JaccardJoin(make_documents_df(spark, rows), 3, 0.8, tile=4).link_counts(),
        expected,
    )


def test_links_pairs_at_exact_threshold_and_long_near_duplicates(spark):
    words = [f"w{i}" for i in range(300)]
    long_text = prose(random.Random(3), 80_000)
    word_lists = [words[:102], words[:92], words[150:252], words[150:241]]
    rows = list(
        enumerate(
            [
                *map(" ".join, word_lists),
                long_text,
                apply_random_edits(random.Random(3), long_text, 100),
            ]
        )
    )
    assert values(
        JaccardJoin(make_documents_df(spark, rows), 3, 0.9).components(), "component_id"
    ) == [0, 0, 2, 3, 4, 4]


def test_candidate_count_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    base_words = prose(random.Random(4), 300).split()
    rows = [
        (i, " ".join([*base_words[: i % 300], f"edit{i}", *base_words[i % 300 :]]))
        for i in range(1_500)
    ]
    original_candidates = JaccardJoin._candidates
    candidate_counts = []

    def spy_candidates(join, matches_df):
        candidate_counts.append(original_candidates(join, matches_df).count())
        return original_candidates(join, matches_df)

    monkeypatch.setattr(JaccardJoin, "_candidates", spy_candidates)
    assert set(
        values(
            JaccardJoin(make_documents_df(spark, rows), 3, 0.9).components(),
            "component_id",
        )
    ) == {0}
    assert sum(candidate_counts) < 5 * len(rows)


def test_prefixes_extend_only_over_low_frequency_shingles():
    unique = [1] * 100
    rare = [2] * 100
    rare_then_common = [2] * 11 + [5_000] * 89
    frequencies = np.array(unique + rare + rare_then_common)
    assert adaptive_prefix_lengths(
        np.array([100] * 3), frequencies, Fraction(9, 10)
    ).tolist() == [0, 26, 11]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_words(spark, rows):
    join = JaccardJoin(make_documents_df(spark, rows))
    assert values(join.components(), "component_id") == [doc_id for doc_id, _ in rows]
    assert collect_rows(join.links()) == []
    assert values(join.link_counts(), "n_links") == [0] * len(rows)
