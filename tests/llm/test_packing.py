import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkcast.llm import pack_plan, packing, queries
from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    documents,
    preserves_clashing_columns,
    edge_case_documents,
    table_rows,
    with_clashing_columns,
)


def sequence_count(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def expected_pieces(rows):
    for doc_id, text in rows:
        ids = brute_force.token_ids(text)
        for piece, end in enumerate(
            range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)
        ):
            start = max(end - 2048, 0)
            yield doc_id, piece, start, end - start, zlib.crc32(
                brute_force.id_bytes(ids[start:end])
            )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24)
)
def test_packing_plan_covers_histogram_exactly(counts):
    packed_counts = Counter()
    for parts, repeats in pack_plan.plan_packing(np.array([0, *counts])):
        assert repeats > 0 and sum(length * copies for length, copies in parts) <= len(
            counts
        )
        for length, copies in parts:
            packed_counts[length] += copies * repeats
    assert packed_counts == Counter(dict(enumerate(counts, 1)))


def test_plan_finds_optimal_packing_missed_by_best_fit_decreasing():
    histogram = np.bincount([4, 3, 3] * 600, minlength=11)
    assert (
        sum(pattern.repeats for pattern in pack_plan.best_fit_decreasing(histogram))
        == 700
    )
    assert sum(pattern.repeats for pattern in pack_plan.plan_packing(histogram)) == 600


def test_packs_large_corpus_with_negligible_padding():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 200_000).astype(int) % 2048 + 1
    patterns = pack_plan.plan_packing(np.bincount(lengths, minlength=2049) * 10_000)
    assert (
        sum(pattern.repeats for pattern in patterns)
        < 1.001 * lengths.sum() * 10_000 / 2048
    )


def test_only_first_piece_is_partial_and_sequences_preserve_token_ids(spark):
    rows = [
        (size, brute_force.id_bytes(range(100 * size, 101 * size)))
        for size in (1, 3, 4, 5, 8, 10)
    ]
    tokens_df = spark.createDataFrame(
        [*rows, (0, b""), (None, None)], "doc_id long, ids binary"
    )
    packed_df = packing.pack_pieces(packing.split_into_pieces(tokens_df, 4), 4)
    longest_doc_df = packed_df.filter("doc_id = 10").select("piece", "start", "length")
    assert sorted(longest_doc_df.collect()) == [(0, 0, 2), (1, 2, 4), (2, 6, 4)]

    actual = sorted(
        (piece.doc_id, piece.piece, row.ids[4 * piece.offset :][: 4 * piece.length])
        for row in packing.assemble_sequences(packed_df).collect()
        for piece in row.pieces
    )
    assert b"".join(ids for *_, ids in actual) == b"".join(ids for _, ids in rows)


def test_packs_skewed_lengths_and_duplicate_rows_in_small_groups(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id % 900 AS doc_id",
        "if(id % 2 = 0, 5, id % 16 + 1) AS length",
        "'x' AS offset",
    )
    rows = packing.pack_pieces(
        with_clashing_columns(pieces_df), 16, rows_per_group=20
    ).collect()
    assert to_multiset((row.doc_id, row.length) for row in rows) == to_multiset(
        pieces_df.drop("offset").collect()
    )
    assert sequence_count(rows, 16) < 1.05 * sum(row.length for row in rows) / 16
    assert preserves_clashing_columns(rows)


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="outside 1 to 16"):
        packing.pack_pieces(spark.createDataFrame([(length,)], "length long"), 16)


def test_packs_sample_documents(spark, data_dir):
    rows = queries.packed_pieces(spark, data_dir).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        expected_pieces(table_rows(data_dir, "documents", "doc_id", "text"))
    )
    assert (
        sequence_count(rows, 2048) <= 1.01 * sum(row.length for row in rows) / 2048 + 1
    )


def test_handles_edge_case_documents(spark):
    rows = queries.packing_layout(
        with_clashing_columns(documents(spark, edge_case_documents()))
    ).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        expected_pieces(edge_case_documents())
    )
    assert sequence_count(rows, 2048)
    assert queries.packing_layout(documents(spark, [])).collect() == []
