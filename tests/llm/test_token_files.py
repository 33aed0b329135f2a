import zlib
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from linkcast.llm import queries
from linkcast.llm.kernels import huffman
from linkcast.llm.kernels.ragged import Ragged
from linkcast.llm.token_files import read_token_files, write_token_files
from linkcast.llm.tokens import tokenize
from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    documents,
    edge_case_documents,
    table_rows,
    with_clashing_columns,
)


def make_tokens_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, ids binary")


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.sampled_from([1, 1, 2, 3, 5, 13, 100, 10**13]), min_size=2, max_size=6),
    st.integers(3, 4),
)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    def satisfies_kraft_inequality(lengths):
        return sum(0.5**length for length in lengths) <= 1

    candidates = filter(
        satisfies_kraft_inequality, product(range(1, max_bits + 1), repeat=len(counts))
    )
    actual = huffman.code_lengths(np.array(counts), max_bits).tolist()
    assert satisfies_kraft_inequality(actual) and max(actual) <= max_bits
    assert np.dot(actual, counts) == min(
        np.dot(lengths, counts) for lengths in candidates
    )


def test_rejects_vocabulary_too_large_for_max_bits():
    with pytest.raises(ValueError, match="at most 3 bits"):
        huffman.code_lengths(np.ones(9), 3)


def test_codes_are_canonical():
    code = huffman.HuffmanCode(np.array([2, 1, 0, 3, 3], np.uint8), block_tokens=2)
    payload, checkpoints = code.encode(
        Ragged.of_lengths(np.array([1, 0, 3, 4, 0]), np.array([4, 1]))
    )
    assert [f"{byte:08b}" for byte in payload.values] == [
        "01011011",
        "10000000",
        "10000000",
    ]
    assert (checkpoints[0].tolist(), checkpoints[1].tolist()) == ([0, 3], [0])


@pytest.mark.parametrize("max_bits", [6, huffman.MAX_CODE_BITS])
def test_blocks_decode_independently(max_bits):
    code = huffman.HuffmanCode(
        huffman.code_lengths(2 ** np.arange(40), max_bits), block_tokens=7
    )
    ids = np.random.default_rng(0).integers(40, size=700)
    payload, checkpoints = code.encode(Ragged.of_lengths(ids, np.array([700])))
    assert code.lengths.max() == max_bits
    for block in range(100):
        decoded = code.decode(
            payload.values, checkpoints.values[[block]], np.array([7])
        )
        assert decoded.tolist() == ids[7 * block :][:7].tolist()


def test_reads_arbitrary_token_ranges(spark, tmp_path):
    end_offsets = list(accumulate(size * 37 % 90 for size in range(1, 60)))
    rows = [
        (doc_id, brute_force.id_bytes(range(start, end)))
        for doc_id, (start, end) in enumerate(
            zip([0, *end_offsets], end_offsets, strict=False)
        )
    ]
    output_dir = f"{tmp_path}/100% [odd] name"
    write_token_files(
        make_tokens_df(spark, rows[::-1]),
        output_dir,
        block_tokens=16,
        shard_tokens=400,
        frame_bytes=200,
    )
    for start, stop in [
        (0, 1),
        (37, 111),
        (100, 1999),
        (end_offsets[-1] - 3, 10**9),
        (500, 500),
    ]:
        actual = (
            read_token_files(spark, output_dir, start, stop).orderBy("start").collect()
        )
        assert b"".join(row.ids for row in actual) == brute_force.id_bytes(
            range(start, min(stop, end_offsets[-1]))
        )
        assert all(
            row.ids.startswith(brute_force.id_bytes([row.start])) for row in actual
        )
    with pytest.raises(FileExistsError):
        write_token_files(make_tokens_df(spark, rows), output_dir)


def test_detects_corrupt_frame_and_ignores_orphan_file(spark, tmp_path):
    write_token_files(
        make_tokens_df(spark, [(1, brute_force.id_bytes([7] * 99))]), str(tmp_path)
    )
    (shard,) = tmp_path.glob("*.tok")
    (tmp_path / "shard-000000-of-a-lost-executor.tok").write_bytes(shard.read_bytes())
    assert read_token_files(spark, str(tmp_path)).collect() == [
        (1, 0, brute_force.id_bytes([7] * 99))
    ]
    # Simulate corruption by overwriting the shard's last byte.
    shard.write_bytes(shard.read_bytes()[:-1] + b"\xff")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_handles_edge_case_documents(spark, tmp_path):
    tokens_df = tokenize(documents(spark, edge_case_documents())).union(
        make_tokens_df(spark, [(3, None)])
    )
    write_token_files(with_clashing_columns(tokens_df), f"{tmp_path}/odd")
    rows = read_token_files(spark, f"{tmp_path}/odd").orderBy("start", "ids").collect()
    doc_ids = [row.doc_id for row in rows]
    assert to_multiset((row.doc_id, row.ids) for row in rows) == to_multiset(
        (doc_id, token_bytes or b"") for doc_id, token_bytes in tokens_df.collect()
    )
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) // 4 for row in rows[:-1]),
    ]

    write_token_files(make_tokens_df(spark, []), f"{tmp_path}/empty")
    assert read_token_files(spark, f"{tmp_path}/empty").collect() == []


def test_sample_documents_round_trip_and_compress_below_two_bytes_per_token(
    spark, data_dir, tmp_path
):
    expected, offset = [], 0
    for doc_id, text in sorted(table_rows(data_dir, "documents", "doc_id", "text")):
        ids = brute_force.token_ids(text)
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(brute_force.id_bytes(ids)))
        )
        offset += len(ids)
    assert (
        sorted(queries.stored_tokens(spark, data_dir, str(tmp_path)).collect())
        == expected
    )
    assert sum(shard.stat().st_size for shard in tmp_path.glob("*.tok")) < 1.3 * offset
