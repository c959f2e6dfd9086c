import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from roamledger.llm.token_files import (
    FileLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from roamledger.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import make_documents_df, library_ids, make_edge_case_rows, prose
from tests.support.compare import assert_same_rows, get_final_plan, collect_rows

VOCABULARY = resolve_vocabulary_path("word_bpe_49k.json")
ROWS = [
    (index * 7919 % 3001, prose(random.Random(index), 60)) for index in range(3_000)
] + make_edge_case_rows()


def reference_token_layout():
    start = 0
    for doc_id, text in sorted(
        ROWS, key=lambda row: (row[0] is not None, row[0], row[1])
    ):
        ids = [*library_ids(VOCABULARY, text), 1]
        yield dict(doc_id=doc_id, start=start, n_tokens=len(ids), ids=ids)
        start += len(ids)


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp(request.param))
    layout = FileLayout(
        request.param, row_group_bytes=32 * 1024, page_bytes=32 * 1024, page_rows=64
    )
    write_token_files(make_documents_df(spark, ROWS), output_dir, VOCABULARY, 1, layout)
    return output_dir, request.param


def test_round_trip_preserves_token_ids_and_order(spark, written):
    assert_same_rows(read_token_files(spark, written[0]), reference_token_layout())
    files = sorted(Path(written[0], "tokens").glob("*.parquet"))
    stored_ids = [
        ids for file in files for ids in pq.read_table(file)["ids"].to_pylist()
    ]
    assert stored_ids == [row["ids"] for row in reference_token_layout()]


def test_files_use_configured_encoding_row_groups_and_page_index(written):
    output_dir, encoding = written
    largest_file = max(
        map(pq.read_metadata, Path(output_dir, "tokens").glob("*.parquet")),
        key=lambda meta: meta.num_rows,
    )
    doc_id_column = largest_file.row_group(0).column(0)
    ids_column = largest_file.row_group(0).column(4)
    assert largest_file.num_row_groups > 1
    assert {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[
        encoding
    ] in ids_column.encodings
    assert "DELTA_BINARY_PACKED" in doc_id_column.encodings
    assert doc_id_column.has_column_index and ids_column.has_offset_index


def test_reads_use_predicate_pushdown_and_column_pruning(spark, written):
    plan = get_final_plan(
        read_token_files(spark, written[0])
        .filter("doc_id = 5")
        .select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,5)" in plan and "ids" not in plan


@pytest.mark.parametrize(
    ("first", "end"), [(0, 3), (200_000, 201_000), (5, 5), (10**9, 10**9 + 5)]
)
def test_read_token_range_returns_stream_slice(spark, written, first, end):
    rows = sorted(
        collect_rows(read_token_range(spark, written[0], first, end)),
        key=lambda row: row["start"],
    )
    token_stream = [
        token_id for row in reference_token_layout() for token_id in row["ids"]
    ]
    assert [token_id for row in rows for token_id in row["ids"]] == token_stream[
        first:end
    ]


def test_write_fails_if_output_exists(spark, written):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_documents_df(spark, ROWS[:1]), written[0], VOCABULARY, 1)


def test_empty_input_writes_no_rows(spark, out_dir):
    write_token_files(make_documents_df(spark, []), out_dir, VOCABULARY, 1)
    assert collect_rows(read_token_files(spark, out_dir)) == []
