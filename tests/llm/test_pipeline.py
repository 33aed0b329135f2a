import pytest

import corpus_pipeline
from linkcast.llm.frames import materialize
from tests.llm.support import (
    to_multiset,
    preserves_clashing_columns,
    edge_case_documents,
    make_text,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
JUNK = range(160, 190)
COPY = 200
NEAR_COPY = 201
LEAK = 202


def article(seed):
    return "\n".join(make_text(f"{seed}/{line}", 25) for line in range(8))


def table(spark, rows):
    return spark.createDataFrame(
        [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows], SCHEMA
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [(doc_id, article(doc_id)) for doc_id in range(100, 160)]
    # Synthetic text, deliberately corrupted for the tests.
    rows += [(doc_id, f"{make_text(doc_id, 1)}$$$ " * 200) for doc_id in JUNK]
    rows += [
        (COPY, article(100)),
        (NEAR_COPY, article(101).replace("\n", " ", 7) + "\nand more"),
    ]
    rows += [(LEAK, f"{article(LEAK)} {make_text('item', 12)}")]
    table(spark, rows).write.parquet(f"{path}/documents.parquet")
    labels = [(doc_id, int(doc_id not in JUNK)) for doc_id in range(110, 180)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, make_text("item", 30))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs_df = with_clashing_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [JUNK, [COPY], [NEAR_COPY], [LEAK]], strict=False
    ):
        filtered_df = materialize(stage(spark, docs_df, folder), name)
        assert filtered_df.dtypes == docs_df.dtypes
        assert to_multiset(filtered_df.collect()) == to_multiset(
            row for row in docs_df.collect() if row.doc_id not in removed_ids
        )
        docs_df = filtered_df


def test_line_dedup_updates_n_chars(spark, folder):
    shared_text = "\n".join(map(article, "abc"))
    docs_df = table(
        spark,
        [(1, f"{article(1)}\n{shared_text}"), (2, f"{shared_text}\n{article(3)}")],
    )
    first, second = sorted(
        corpus_pipeline.remove_repeated_lines(spark, docs_df, folder).collect()
    )
    assert len(article(3)) <= second.n_chars == len(second.text) < first.n_chars - 200


def test_valid_edge_case_documents_pass_through_unchanged(spark, folder):
    rows = [row for row in edge_case_documents() if row[0] != 6]
    docs_df = with_clashing_columns(table(spark, rows))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder), name)
    assert to_multiset(docs_df.select("doc_id", "text").collect()) == to_multiset(rows)
    assert preserves_clashing_columns(docs_df.collect())
    assert corpus_pipeline.pack_sequences(spark, docs_df, folder).filter(
        "piece = 0"
    ).count() == len(rows)


def test_pipeline_packs_only_clean_documents(spark, folder):
    assert sorted(
        row.doc_id for row in corpus_pipeline.run_pipeline(spark, folder).collect()
    ) == list(range(100, 160))


def test_empty_input_produces_no_pieces(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
