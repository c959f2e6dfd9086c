import random

import pytest

from roamledger.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    apply_random_edits,
    make_documents_df,
    make_edge_case_rows,
    prose,
)
from tests.support.compare import collect_rows, values

# Synthetic insults, invented for these tests.
INSULTS = ["zorkwit", "quazzle", "jyx", "wumpthick", "schtück"]


def insulting(chance, words):
    tokens = prose(chance, words).split()
    for _ in range(2 + words // 40):
        tokens.insert(chance.randrange(len(tokens)), chance.choice(INSULTS))
    return " ".join(tokens)


def make_labelled_data(seed, count):
    rng = random.Random(seed)
    texts = [
        (insulting if doc_id % 5 == 0 else prose)(rng, rng.randint(5, 400))
        for doc_id in range(count)
    ]
    return list(enumerate(texts)), [
        (doc_id, int(doc_id % 5 == 0)) for doc_id in range(count)
    ]


def fitted(spark, rows, labels, **options):
    return fit_toxicity(
        make_documents_df(spark, rows),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = make_labelled_data(1, 500)
    rng = random.Random(2)
    duplicated_text = "harmlessword " + insulting(rng, 300)
    rows += [
        (1_000 + index, apply_random_edits(rng, duplicated_text, 1))
        for index in range(40)
    ] + make_edge_case_rows()
    labels += [(1_000 + index, 1) for index in range(40)]
    return fitted(
        spark,
        rows,
        [*labels, (None, 1), (1, None), (0, 0), (-1, 0), (-7, 0), (-9, 0), (5_000, 1)],
    )


def test_classifies_held_out_documents(spark, model):
    rows, labels = make_labelled_data(3, 300)
    assert (
        values(
            score_toxicity(make_documents_df(spark, rows), model), "doc_id", "predicted"
        )
        == labels
    )


def test_near_duplicates_do_not_add_benign_words_to_toxic_dictionary(model):
    assert (
        set(INSULTS) <= set(model.dictionaries.toxic)
        and "harmlessword" not in model.dictionaries.toxic
    )


def test_detects_toxic_passage_at_end_of_long_document(spark, model):
    rng = random.Random(4)
    text = prose(rng, 60_000)
    rows = [(1, text), (2, f"{text} {insulting(rng, 300).upper()}")]
    assert values(
        score_toxicity(make_documents_df(spark, rows), model), "doc_id", "predicted"
    ) == [(1, 0), (2, 1)]


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    scored_rows = collect_rows(
        score_toxicity(
            make_documents_df(spark, make_edge_case_rows()),
            model,
            keep=["doc_id", "score", "a.b"],
        )
    )
    assert len(scored_rows) == len(make_edge_case_rows()) and list(scored_rows[0]) == [
        "doc_id",
        "a.b",
        "score",
        "predicted",
    ]
    assert all(0 <= row["score"] < 0.3 and row["predicted"] == 0 for row in scored_rows)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    rows = [(1, "some words"), (2, None)]
    assert values(
        score_toxicity(make_documents_df(spark, rows), fitted(spark, rows, labels)),
        "score",
    ) == [score, score]


def test_model_trained_on_empty_texts_predicts_class_prior(spark):
    rows = [(1, ""), (2, None)]
    scores = values(
        score_toxicity(
            make_documents_df(spark, rows), fitted(spark, rows, [(1, 0), (2, 1)])
        ),
        "score",
    )
    assert scores == pytest.approx([0.5, 0.5])


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            score_toxicity(make_documents_df(spark, []), fitted(spark, [], [(1, 1)]))
        )
        == []
    )
