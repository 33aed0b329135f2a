import random
from fractions import Fraction

from linkcast.llm import jaccard_join
from linkcast.llm.components import connected_components
from linkcast.llm.jaccard_join import JaccardJoin
from linkcast.llm.kernels import pivots
from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    documents,
    preserves_clashing_columns,
    edge_case_documents,
    make_text,
    with_clashing_columns,
)


def make_near_duplicates(count, families, seed=0):
    """Generate texts by mutating earlier ones, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [make_text(family, 80).split() for family in range(families)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = make_text(rng.random(), 1)
        texts.append(
            words[rng.randint(0, 4) :]
            + make_text(rng.random(), rng.randint(0, 4)).split()
        )
    return dict(
        zip(rng.sample(range(-500, 5000), count), map(" ".join, texts), strict=True)
    )


def assert_exact(spark, join, texts):
    docs = documents(spark, texts.items())
    pairs = brute_force.similar_pairs(texts, join.width, Fraction(str(join.threshold)))
    rows = join.components(docs).collect()
    assert {row.doc_id: row.component_id for row in rows} == brute_force.components(
        texts, pairs
    )
    assert all(
        row.n_shingles == len(brute_force.shingles(texts[row.doc_id], join.width))
        for row in rows
    )

    edges, members = join.pairs(docs)
    classes = brute_force.components(
        texts, [pair for pair, similarity in pairs.items() if similarity == 1]
    )
    assert {row.doc_id: row.class_id for row in members.collect()} == classes
    expected_edges = [
        (*pair, similarity)
        for pair, similarity in pairs.items()
        if all(classes[n] == n for n in pair)
    ]
    assert to_multiset(edges.collect()) == to_multiset(expected_edges)
    assert expected_edges


def test_recursive_splitting_within_task_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pivots, "_TILE_ROWS", 5)
    monkeypatch.setattr(pivots, "_TILE_COLUMNS", 50)
    assert_exact(spark, JaccardJoin(), make_near_duplicates(400, families=6))


def test_oversized_regions_without_broadcast_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("linkcast.llm.frames.MAX_BROADCAST_ROWS", 0)
    join = JaccardJoin(block_bytes=20_000, region_shingles=25_000)
    assert_exact(spark, join, make_near_duplicates(300, families=2, seed=1))


def test_dense_unigram_sets_match_brute_force(spark):
    rng = random.Random(2)
    texts = {
        n: " ".join(rng.sample("abcdefghijklmn", rng.randint(3, 9))) for n in range(200)
    }
    assert_exact(
        spark, JaccardJoin(width=1, threshold=0.85, region_shingles=30_000), texts
    )


def test_threshold_is_exact_and_only_ascii_case_and_whitespace_are_normalized(spark):
    rows = [
        (1, make_text(1, 104)),
        (2, make_text(1, 79)),
        (3, make_text(2, 104)),
        (4, make_text(2, 78)),
    ]
    rows += [
        (5, "Big  É\tday"),
        (6, "big É day\n"),
        (7, "big é day"),
        (8, "big\xa0É day"),
    ]
    actual = (
        JaccardJoin()
        .components(documents(spark, rows))
        .select("doc_id", "n_shingles", "component_id")
    )
    shingle_counts = [100, 75, 100, 74, 1, 1, 1, 1]
    component_ids = [1, 1, 3, 4, 5, 5, 7, 8]
    assert sorted(actual.collect()) == list(
        zip(range(1, 9), shingle_counts, component_ids, strict=True)
    )


def test_handles_edge_case_documents(spark):
    long_id, long_text = edge_case_documents()[-2]
    rows = [
        *edge_case_documents(),
        (None, make_text(5, 40)),
        (8, make_text(8, 31)),
        (9, long_text + " more"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    duplicate_of = {6: 5, 8: 7, long_id: 9}
    expected = [
        (n, len(brute_force.shingles(text)), duplicate_of.get(n, n)) for n, text in rows
    ]
    assert to_multiset(
        JaccardJoin().components(docs).drop("class_id").collect()
    ) == to_multiset(expected)

    deduplicated = JaccardJoin().deduplicate(docs).collect()
    assert to_multiset((row.doc_id, row.text) for row in deduplicated) == to_multiset(
        row for row in rows if row[0] not in duplicate_of
    )
    assert preserves_clashing_columns(deduplicated)


def test_chain_of_overlapping_documents_does_not_merge_into_one_region(
    spark, monkeypatch
):
    original_neighbourhoods = jaccard_join._neighbourhoods
    region_sizes = []

    def record_region_sizes(*args):
        members = original_neighbourhoods(*args)
        region_sizes.extend(
            row["count"] for row in members.groupBy("region").count().collect()
        )
        return members

    monkeypatch.setattr(jaccard_join, "_neighbourhoods", record_region_sizes)
    rows = [(n, f"{make_text(n, 100)} {make_text(n + 1, 100)}") for n in range(500)]
    assert JaccardJoin().deduplicate(documents(spark, rows)).count() == 500
    assert 2 <= max(region_sizes) <= 3


def test_handles_empty_table(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(5).sample(range(10_000), 400)
    edges = [
        *zip(nodes[:150], nodes[1:151], strict=True),
        *((nodes[200], n) for n in nodes[200:]),
    ]
    actual = connected_components(
        spark.createDataFrame(edges * 2, "left long, right long")
    )
    expected = [
        pair
        for pair in brute_force.components(nodes, edges).items()
        if pair[0] != pair[1]
    ]
    assert to_multiset(actual.collect()) == to_multiset(expected)
