import random
import struct
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roamledger.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    plan_bins,
)
from roamledger.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import make_documents_df, library_ids, make_edge_case_rows, prose
from tests.support.compare import assert_same_rows, collect_rows

VOCABULARY = resolve_vocabulary_path("byte_bpe_50k.json")


def reference_bin_loads(lengths, capacity):
    """Return sorted bin loads after pairing large items and packing the rest one by one with best-fit decreasing."""
    sorted_lengths = sorted(lengths, reverse=True)
    large_items = [length for length in sorted_lengths if 3 * length > capacity]
    loads = []
    while large_items:
        load = large_items.pop(0)
        paired_item = next((item for item in large_items if load + item <= capacity), 0)
        if paired_item:
            large_items.remove(paired_item)
        loads.append(load + paired_item)
    for length in (length for length in sorted_lengths if 3 * length <= capacity):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def get_validated_bin_loads(placements):
    bins = defaultdict(list)
    for bin_id, offset, length in placements:
        bins[bin_id].append((offset, length))
    for items in bins.values():
        offsets, lengths = zip(*sorted(items))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
    return sorted(sum(length for _, length in items) for items in bins.values())


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=120)
        )
    )
)
def test_histogram_packing_matches_per_item_reference(case):
    capacity, lengths = case
    plan = plan_bins(Counter(lengths), capacity)
    slots = [
        (entry, slot) for entry in plan for slot in range(entry.bins * entry.per_bin)
    ]
    ranks = sorted((entry.length, entry.first_rank + slot) for entry, slot in slots)
    assert ranks == sorted(
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    )
    placements = (
        (
            entry.first_bin + slot // entry.per_bin,
            entry.first_offset + slot % entry.per_bin * entry.length,
            entry.length,
        )
        for entry, slot in slots
    )
    assert get_validated_bin_loads(placements) == reference_bin_loads(lengths, capacity)


def split_into_chunks(rows, capacity):
    for doc_id, text in rows:
        token_ids = [*library_ids(VOCABULARY, text), 2]
        for piece_index, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(token_ids), 0, -capacity))])
        ):
            token_bytes = struct.pack(f"<{end - start}I", *token_ids[start:end])
            yield dict(
                doc_id=doc_id,
                piece=piece_index,
                start=start,
                length=end - start,
                ids=token_bytes,
            )


def test_packs_every_token_exactly_once(spark):
    rng = random.Random(1)
    rows = [
        (i, prose(rng, rng.randint(1, 120))) for i in range(300)
    ] + make_edge_case_rows()
    rows += [(1_000 + i, "the same short text") for i in range(200)] + [
        (2_000, " a" * 127)
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, rows), VOCABULARY, 2, 128), 128
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"), split_into_chunks(rows, 128)
    )

    pieces = sorted(
        collect_rows(packed_df), key=lambda row: (row["sequence_id"], row["offset"])
    )
    loads = get_validated_bin_loads(
        (row["sequence_id"], row["offset"], row["length"]) for row in pieces
    )
    assert loads == reference_bin_loads([row["length"] for row in pieces], 128)
    sequences = sorted(
        collect_rows(assemble_sequences(packed_df)), key=lambda row: row["sequence_id"]
    )
    assert b"".join(row["ids"] for row in sequences) == b"".join(
        row["ids"] for row in pieces
    )


def test_preserves_extra_columns_with_conflicting_names(spark):
    extra_exprs = [
        "'mine' AS " + name for name in ("lane", "rank", "row", "bins", "offset")
    ]
    packed_df = pack_pieces(
        spark.range(1).selectExpr(
            "id AS doc_id", "0 AS piece", "5 AS length", *extra_exprs
        )
    )
    passthrough_values = dict.fromkeys(("lane", "rank", "row", "bins"), "mine")
    assert collect_rows(packed_df) == [
        dict(doc_id=0, piece=0, length=5, **passthrough_values, sequence_id=0, offset=0)
    ]


@pytest.mark.parametrize("length", ["NULL", "0", "1025"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 1024"):
        pack_pieces(
            spark.range(1).selectExpr(
                "id AS doc_id", "0 AS piece", f"CAST({length} AS long) AS length"
            )
        )


def test_handles_empty_input(spark):
    assert (
        collect_rows(
            pack_pieces(
                tokenize_into_pieces(make_documents_df(spark, []), VOCABULARY, 2)
            )
        )
        == []
    )
