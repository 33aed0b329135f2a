import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit

from linkcast.llm import line_dedup, queries
from linkcast.llm.line_dedup import line_chunks, remove_repeated_chunks
from tests.llm.support import (
    to_multiset,
    documents,
    preserves_clashing_columns,
    edge_case_documents,
    make_text,
    table_rows,
    with_clashing_columns,
)


def lines(first_seed, count):
    return [make_text(seed, 6) for seed in range(first_seed, first_seed + count)]


def collect_chunks(spark, texts, **chunk_options):
    chunks_df = documents(spark, enumerate(texts)).select(
        line_chunks(col("text"), **chunk_options)
    )
    return [row[0] for row in chunks_df.collect()]


def brute_force_dedup(spark, rows, pair_key=lambda before, after: (before, after)):
    """Split texts between adjacent lines whose pair is unique, then deduplicate chunks in order."""
    pair_counts = Counter(
        pair_key(*pair) for _, text in rows for pair in pairwise(text.split("\n"))
    )
    segments = []
    for doc_id, text in rows:
        segments.append((doc_id, text.split("\n")[:1]))
        for before, after in pairwise(text.split("\n")):
            if pair_counts[pair_key(before, after)] == 1:
                segments.append((doc_id, []))
            segments[-1][1].append(after)

    seen = set()
    retained_chunks = defaultdict(list)
    chunk_counts = Counter()
    segment_chunks = collect_chunks(
        spark, ["\n".join(segment) for _, segment in segments]
    )
    for (doc_id, segment), chunks in zip(segments, segment_chunks, strict=True):
        is_passage = sum(bool(line.strip()) for line in segment) >= 2
        for chunk in chunks if is_passage else segment:
            if chunk not in seen or "\n" not in chunk or not chunk.strip():
                retained_chunks[doc_id].append(chunk)
            seen.add(chunk)
            chunk_counts[doc_id] += 1
    return [
        (
            n,
            "\n".join(retained_chunks[n]),
            chunk_counts[n],
            chunk_counts[n] - len(retained_chunks[n]),
        )
        for n, _ in rows
    ]


def collect_summary(df):
    return sorted(df.select("doc_id", "text", "n_chunks", "n_chunks_removed").collect())


@pytest.mark.parametrize(("least", "most"), [(2, 32), (4, 6)])
def test_chunks_reconstruct_text_and_respect_size_limits(spark, least, most):
    texts = ["\n".join(lines(0, count)) for count in range(1, 40)]
    texts += ["same\n" * 100, "\n\n", "a\r\nb"]
    for text, chunks in zip(
        texts,
        collect_chunks(spark, texts, min_lines=least, max_lines=most),
        strict=True,
    ):
        sizes = [chunk.count("\n") + 1 for chunk in chunks]
        assert "\n".join(chunks) == text
        assert len(chunks) == 1 or least <= min(sizes) <= max(sizes) < most + least


def test_chunk_boundaries_are_stable_when_lines_are_prepended(spark):
    texts = ["\n".join(lines(1000 * shift, shift) + lines(0, 90)) for shift in range(8)]
    original, *shifted = collect_chunks(spark, texts)
    assert len(original) > 20
    assert all(chunks[2 - len(original) :] == original[2:] for chunks in shifted)


@pytest.mark.parametrize("length", [2, 5, 40])
def test_deduplicates_shared_passage_and_preserves_unique_lines(spark, length):
    passage = lines(0, length)
    unique_lines = {doc_id: lines(1000 * doc_id, 4 + doc_id) for doc_id in range(1, 6)}
    rows = [
        (doc_id, "\n".join(doc_lines[:doc_id] + passage + doc_lines[doc_id:]))
        for doc_id, doc_lines in unique_lines.items()
    ]
    first, *others = collect_summary(remove_repeated_chunks(documents(spark, rows)))
    assert first.text == rows[0][1]
    assert all(row.text.split("\n") == unique_lines[row.doc_id] for row in others)


def test_deduplicates_excerpt_of_longer_passage(spark):
    passage = lines(0, 90)
    rows = [
        (1, "\n".join(passage)),
        (2, "\n".join(passage)),
        (3, "\n".join(passage[17:70])),
    ]
    _, duplicate, excerpt = collect_summary(
        remove_repeated_chunks(documents(spark, rows))
    )
    assert duplicate.text == ""
    assert not any(line in excerpt.text for line in passage[25:62])


def test_preserves_single_duplicate_line_between_blank_lines(spark):
    rows = [
        (n, f"{make_text(n, 9)}\n\nIntroduction\n\n{make_text(n + 50, 9)}")
        for n in range(20)
    ]
    result = collect_summary(remove_repeated_chunks(documents(spark, rows)))
    assert [(row.doc_id, row.text) for row in result] == rows


@pytest.mark.parametrize("collide", [False, True], ids=["hashes", "colliding hashes"])
def test_deduplicates_within_and_across_documents(spark, monkeypatch, collide):
    rng = random.Random(1)
    line_pool = ["a", "b", "A", ""] * 40 + lines(0, 20)
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 25)))) for n in range(60)
    ]
    if collide:
        monkeypatch.setattr(line_dedup, "_seam_hash", lambda before, after: lit(0))
    expected = (
        brute_force_dedup(spark, rows, lambda *_: 0)
        if collide
        else brute_force_dedup(spark, rows)
    )
    assert collect_summary(remove_repeated_chunks(documents(spark, rows))) == expected


def test_sample_documents_match_brute_force(spark, data_dir):
    expected = brute_force_dedup(
        spark, sorted(table_rows(data_dir, "documents", "doc_id", "text"))
    )
    assert any(n_removed for *_, n_removed in expected)
    assert collect_summary(queries.texts_without_repeats(spark, data_dir)) == expected


def test_text_column_is_shuffled_once(spark, data_dir, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    remove_repeated_chunks(spark.read.parquet(f"{data_dir}/documents.parquet")).explain(
        "formatted"
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    # dropDuplicates carries the text in an aggregation buffer, identified by its valueSet flag.
    assert (
        sum(
            bool(re.search(r"\b(text|valueSet)#", columns))
            for columns in exchange_inputs
        )
        == 1
    )


def test_handles_edge_case_documents(spark):
    text = "\n".join(lines(0, 9))
    other_text = "\n".join(lines(50, 9))
    unchanged_rows = [
        *edge_case_documents(),
        (20, text),
        (20, text),
        (None, other_text),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*unchanged_rows, (21, text), (-9, other_text)])
    )
    result_df = remove_repeated_chunks(docs_df.withColumn("n_chunks", lit("old")))
    rows = result_df.collect()
    expected = [(*row, 0) for row in unchanged_rows] + [
        (21, "", len(text)),
        (-9, "", len(other_text)),
    ]
    assert to_multiset(
        (row.doc_id, row.text, row.n_chars_removed) for row in rows
    ) == to_multiset(expected)
    assert preserves_clashing_columns(rows) and result_df.columns.count("n_chunks") == 1
    assert remove_repeated_chunks(documents(spark, [])).collect() == []
