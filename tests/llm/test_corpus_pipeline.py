"""End-to-end pipeline tests on a synthetic corpus that exercises every stage and includes a fake credential."""

import random

import pytest

import corpus_pipeline
from roamledger.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import apply_random_edits, library_ids, prose
from tests.llm.test_toxicity import insulting, make_labelled_data
from tests.support.compare import collect_rows, values

DOCUMENT_SCHEMA = (
    "doc_id long, text string, source string, n_chars long, row int, score string"
)


def run(spark, data_dir, documents, labels):
    rows = [
        (doc_id, text, None, None if text is None else len(text), 1, "extra")
        for doc_id, text in documents
    ]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return {
        name: spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    training_rows, labels = make_labelled_data(1, 300)
    rng = random.Random(5)
    duplicate_text = prose(rng, 200)
    near_duplicate_text = prose(rng, 30_000)
    cases = [
        (1_000, insulting(rng, 100)),
        *(
            (1_001, duplicate_text),
            (1_002, duplicate_text.capitalize()),
            (1_002, duplicate_text.capitalize()),
        ),
        *(
            (1_003, near_duplicate_text),
            (1_004, apply_random_edits(rng, near_duplicate_text, 200)),
        ),
        (1_005, "log in with password=4f9a0c77d2e1b3 today"),
        *(
            (1_006, ""),
            (1_007, None),
            (None, "no id"),
            (None, "no id either"),
            (1_008, "one id"),
            (1_008, "two texts"),
        ),
    ]
    return run(spark, tmp_path_factory.mktemp("corpus"), training_rows + cases, labels)


def filter_test_cases(docs_df):
    return docs_df.filter("doc_id IS NULL OR doc_id >= 1000")


def test_each_filter_drops_only_expected_documents(stages):
    remaining_ids = [
        None,
        None,
        1_001,
        1_002,
        1_002,
        1_003,
        1_004,
        1_005,
        1_006,
        1_007,
        1_008,
        1_008,
    ]
    for name, dropped_ids in (
        ("toxicity", []),
        ("exact_dedup", [1_001, 1_002, 1_006]),
        ("jaccard_join", [1_004]),
    ):
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert values(filter_test_cases(stages[name]), "doc_id") == remaining_ids
        assert stages[name].count() == 240 + len(remaining_ids)


def test_redacts_only_secrets_and_preserves_schema(stages):
    input_df = stages["jaccard_join"]
    redacted_df = stages["secret_scan"]
    assert all(
        stages[name].dtypes == input_df.dtypes
        for name in ("toxicity", "exact_dedup", "secret_scan")
    )
    assert input_df.columns == [
        column.split()[0] for column in DOCUMENT_SCHEMA.split(", ")
    ]
    assert values(redacted_df.exceptAll(input_df), "text", "n_chars") == [
        ("log in with password=<SECRET> today", 35)
    ]
    assert redacted_df.count() == input_df.count()


def test_packing_preserves_token_count(stages):
    texts = values(stages["secret_scan"], "text")
    token_count = sum(
        len(library_ids(resolve_vocabulary_path("byte_bpe_50k.json"), text)) + 1
        for text in texts
    )
    assert (
        sum(len(piece["ids"]) for piece in collect_rows(stages["best_fit_packing"]))
        == 4 * token_count
    )


def test_deduplicates_rows_with_unorderable_map_column(spark):
    rows = [
        (1, "the same text", {"crawl": "b"}),
        (1, "the same text", {"crawl": "a"}),
        (2, "another text", None),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, meta map<string, string>"
    )
    deduplicated_df = corpus_pipeline.drop_exact_copies(spark, docs_df, "")
    assert values(deduplicated_df, "doc_id", "meta.crawl") == [(1, "a"), (2, None)]


def test_handles_empty_input(spark, tmp_path):
    assert all(stage_df.isEmpty() for stage_df in run(spark, tmp_path, [], []).values())
