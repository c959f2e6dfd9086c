"""Test the queries on the sample documents against reference SQL, public libraries and held-out labels."""

import hashlib
import re
import struct
import zlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from roamledger.llm import queries, queries_sql
from roamledger.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import library_ids
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    query_duckdb,
    read_table_rows,
    values,
)


@pytest.fixture(scope="module")
def texts(sample_tables):
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_tables, "documents")
        )
    )


@pytest.mark.parametrize("name", ["exact_dedup", "near_duplicate_components"])
def test_deduplication_matches_reference_sql(spark, sample_tables, name):
    expected = query_duckdb(sample_tables, getattr(queries_sql, name.upper()))
    assert_same_rows(getattr(queries, name)(spark, sample_tables), expected)


def test_token_files_match_reference_tokenizer(spark, sample_tables, texts):
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = [*library_ids(resolve_vocabulary_path("word_bpe_49k.json"), text), 1]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append(
            dict(doc_id=doc_id, start=start, n_tokens=len(ids), ids_crc32=checksum)
        )
        start += len(ids)
    assert_same_rows(queries.token_files(spark, sample_tables), expected)


def test_packing_preserves_token_count_with_under_one_percent_padding(
    spark, sample_tables, texts
):
    token_counts = Counter()
    for sequence_id, length in values(
        queries.best_fit_packing(spark, sample_tables), "sequence_id", "length"
    ):
        token_counts[sequence_id] += length
    vocabulary_path = resolve_vocabulary_path("byte_bpe_50k.json")
    assert token_counts.total() == sum(
        len(library_ids(vocabulary_path, text)) + 1 for text in texts.values()
    )
    assert max(
        token_counts.values()
    ) == 1024 and token_counts.total() > 0.99 * 1024 * len(token_counts)


def test_sentence_piece_round_trip_matches_reference_tokenizer(
    spark, sample_tables, texts
):
    reference = SentencePieceProcessor(
        model_file=resolve_vocabulary_path("piece_bpe_32k.model")
    )
    result = values(
        queries.sentence_piece_round_trip(spark, sample_tables),
        "doc_id",
        "round_trip",
        "ids",
    )
    assert result == [
        (doc_id, True, reference.encode(text)) for doc_id, text in texts.items()
    ]


def test_secret_scan_reports_assignments_digests_and_novel_secrets(
    spark, large_sample_tables
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(large_sample_tables, "documents")
    }
    rows = collect_rows(queries.secret_scan(spark, large_sample_tables))
    for row in rows:
        spans = [span for span in row["spans"].split(",") if span]
        known_spans = ",".join(span for span in spans if not span.startswith("novel"))
        assert row["base_sha256"] == hashlib.sha256(known_spans.encode()).hexdigest()
        assert row["n_assign"] == len(
            re.findall(r"(?i)(?:password|token|secret|key) ?[:=]", texts[row["doc_id"]])
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] + row["n_novel"] == len(
            spans
        )
        assert known_spans or not spans
    assert len(rows) == len(texts)
    assert (
        sum(row["n_novel"] for row in rows)
        >= 0.95 * sum(row["n_assign"] for row in rows)
        > 0
    )


def test_assignment_spans_start_at_key_name_and_are_sorted_by_offset(spark, tmp_path):
    # These credentials are fake.
    spans_by_text = {
        "é😀 API_Key : 'abc.def=1'": "assign:3:23",
        "token=AKIA" + "X" * 12: "assign:0:22,access:6:22",
        "AKIA" + "X" * 12 + "TOKEN=aaaaaaaa": "access:0:21,assign:16:30",
        "0" * 31 + "apikey=" + "a" * 32: "hex:0:32,assign:31:70,hex:38:70",
        "passwd=1234567": "",
        None: "",
    }
    docs_df = spark.createDataFrame(
        list(enumerate(spans_by_text)), "doc_id long, text string"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    result = values(
        queries.secret_scan(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    )

    assert result == [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(spans_by_text.values())
    ]


def test_license_scan_returns_matching_families_or_unknown(spark, sample_tables, texts):
    markers = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT L",
        "proprietary": "All rights",
    }
    expected = [
        [family for family, marker in markers.items() if marker in text] or ["unknown"]
        for text in texts.values()
    ]
    assert values(
        queries.license_scan(spark, sample_tables), "doc_id", "families"
    ) == list(zip(texts, expected))


def test_toxicity_precision_and_recall_on_held_out_labels(spark, large_sample_tables):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(large_sample_tables, "labels")
    }
    rows = collect_rows(queries.toxicity(spark, large_sample_tables))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["predicted"]) for row in rows if row["held_out"]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + max(confusion_matrix[1, 0], confusion_matrix[0, 1])
    )
