import random

import pytest
from pyspark.sql.functions import col, lit

from linkcast.llm.decontamination import detect_contamination, drop_contaminated
from linkcast.llm.phrase_index import PhraseIndex, extract_terms
from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    documents,
    preserves_clashing_columns,
    edge_case_documents,
    make_text,
    with_clashing_columns,
)


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def assert_equals_brute_force(spark, rows, items, width=10):
    index = PhraseIndex.build(with_clashing_columns(documents(spark, rows)))
    report = detect_contamination(
        index, with_clashing_columns(make_benchmark(spark, items)), width
    ).collect()
    hits = brute_force.benchmark_hits([text for _, text in rows], items, width)
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            bool(positions),
            tuple(sorted(positions)),
            tuple(item_ids),
        )
        for (doc_id, _), (n_words, positions, item_ids) in zip(rows, hits, strict=True)
    ]

    def expand_spans(row):
        return tuple(position for span in row.spans for position in range(*span))

    actual = [
        (r.doc_id, r.n_words, r.n_hit, r.contaminated, expand_spans(r), tuple(r.items))
        for r in report
    ]
    assert to_multiset(actual) == to_multiset(expected)
    return sum(row.contaminated for row in report)


@pytest.mark.parametrize("broadcast_rows", [500_000, 0], ids=["broadcast", "shuffle"])
def test_detects_overlapping_ngrams_in_small_vocabulary(
    spark, monkeypatch, configure, broadcast_rows
):
    monkeypatch.setattr("linkcast.llm.frames.MAX_BROADCAST_ROWS", broadcast_rows)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(3)

    def make_random_text(max_words):
        return " ".join(
            rng.choices(["a", "A,", "b", "c-", "É", "é"], k=rng.randint(0, max_words))
        )

    rows = [(doc_id, make_random_text(40)) for doc_id in range(80)]
    items = [(item_id, make_random_text(9)) for item_id in range(5, 17)]
    assert 10 < assert_equals_brute_force(spark, rows, items, width=4) < 80


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [(10, make_text(5, 12))] * 2 + [
        (9, make_text(5, 10).upper()),
        (None, make_text(8, 11)),
    ]
    items += [
        (1, None),
        (2, "?!"),
        (3, "one"),
        (4, make_text(1500, 30)),
        (5, make_text(9, 2)),
    ]
    assert assert_equals_brute_force(spark, edge_case_documents(), items) == 7


def test_word_splitting_and_lowercasing_are_ascii_only(spark):
    # The Kelvin sign is the one non-ASCII character that lowercases to an ASCII letter.
    chars = [*map(chr, range(0x180)), "\N{KELVIN SIGN}", "\N{LINE SEPARATOR}", "😀"]
    text = " ".join(f"X{char}y" for char in chars)
    terms = documents(spark, [(1, text)]).select(extract_terms(col("text"))).first()[0]
    pairs = set(zip(brute_force.index_words(text), terms, strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(terms))


def test_handles_empty_tables(spark):
    assert assert_equals_brute_force(spark, [], [(1, "a b")]) == 0
    assert assert_equals_brute_force(spark, [(1, "a b")], []) == 0


def test_persisted_index_supports_phrase_and_proximity_search(spark, tmp_path):
    texts = [
        "the red fox ran",
        "the red old fox ran",
        "ran the red very very old fox",
        "the red ran",
    ]
    PhraseIndex.build(documents(spark, enumerate(texts)), f"{tmp_path}/index [1]")
    index = PhraseIndex.open(spark, f"{tmp_path}/index [1]")
    phrases = spark.range(1).select(
        col("id").alias("phrase"), extract_terms(lit("The red FOX ran")).alias("terms")
    )

    def find_matches(slop):
        matches = index.search(phrases, slop).join(index.documents(), "doc")
        return sorted(matches.select("doc_id", "start").collect())

    assert find_matches(0) == [(0, 0)]
    assert find_matches(1) == [(0, 0), (1, 1)]


def test_drops_contaminated_documents_but_keeps_nine_word_overlaps(spark):
    rows = [
        (1, f"before {make_text(1, 10)} after"),
        (2, make_text(1, 9)),
        (3, None),
        (None, make_text(1, 30)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    clean_rows = drop_contaminated(
        docs, make_benchmark(spark, [(1, make_text(1, 30))])
    ).collect()
    assert sorted(row.doc_id for row in clean_rows) == [2, 3]
    assert preserves_clashing_columns(clean_rows)
