import hashlib
import random
from collections import defaultdict

import pytest

from roamledger.llm import exact_dedup
from tests.llm.corpus import make_documents_df, lowered, make_edge_case_rows, prose
from tests.support.compare import assert_same_rows, get_final_plan, collect_rows


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[lowered(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        for doc_id in ids:
            yield dict(
                doc_id=doc_id,
                keep_id=keep_id,
                group_size=len(ids),
                kept=doc_id == keep_id,
                text_sha256=digest,
            )


def corpus():
    rng = random.Random(1)
    texts = [prose(rng, 400) for _ in range(30)]
    reordered_texts = ["\n".join(reversed(text.split("\n"))) for text in texts[:5]]
    variants = [
        *texts,
        *texts[:8],
        *map(str.upper, texts[:5]),
        *map(str.title, texts[:5]),
        *reordered_texts,
        texts[0] + " ",
    ]
    return [*enumerate(variants), *make_edge_case_rows()]


@pytest.mark.parametrize("id_bytes", [8, 1])
def test_groups_exact_duplicates_despite_hash_collisions(spark, id_bytes):
    result_df = exact_dedup.find_exact_duplicates(
        make_documents_df(spark, corpus()), chunk_bytes=128, id_bytes=id_bytes
    )
    assert_same_rows(result_df, reference_exact_dedup(corpus()))


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    text = prose(random.Random(2), 5_000)
    docs_df = make_documents_df(
        spark, [(1, text), (2, "put in front " + text), (3, "x" * 5_000)]
    )
    chunks = {
        row["doc_id"]: row["chunks"]
        for row in collect_rows(exact_dedup.chunk_documents(docs_df, 256))
    }
    assert "".join(chunks[1]) == text
    assert len(chunks[1]) > 50 and len(set(chunks[1]) - set(chunks[2])) <= 2
    assert list(map(len, chunks[3])) == [1024] * 4 + [904]


def test_plans_contain_no_python_udfs(spark, sample_tables):
    docs_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    for result_df in (
        exact_dedup.build_chunk_catalog(exact_dedup.chunk_documents(docs_df)),
        exact_dedup.build_chunk_recipes(docs_df),
    ):
        plan = get_final_plan(result_df)
        assert "Python" not in plan and "Arrow" not in plan
        assert plan.count("{0,1023}") == plan.count("lower(") == 1


def test_handles_empty_input(spark):
    assert (
        collect_rows(exact_dedup.find_exact_duplicates(make_documents_df(spark, [])))
        == []
    )
