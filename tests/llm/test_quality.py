from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from linkcast.llm import queries
from linkcast.llm.kernels import factorisation
from linkcast.llm.kernels.ragged import Ragged
from linkcast.llm.quality import QualityModel
from tests.llm.support import (
    documents,
    preserves_clashing_columns,
    edge_case_documents,
    make_text,
    table_rows,
    with_clashing_columns,
)

NUMBERS = Ragged(np.array([0, 5, 9, 700, 5, 31]), np.array([0, 4, 6]))
VALUES = np.array([0.5, -1.0, 2.0, 0.3, 1.5, -0.7])


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def make_low_quality_text(seed):
    # Synthetic text, deliberately corrupted for the tests.
    return " ".join(f"{word.upper()}!!" for word in make_text(seed, 5).split() * 10)


@pytest.fixture
def machine():
    model = factorisation.FactorisationMachine(3)
    rng = np.random.default_rng(1)
    model.weights = rng.normal(0, 0.5, model.weights.shape)
    model.factors = rng.normal(0, 0.5, model.factors.shape)
    return model


def test_logits_match_explicit_pairwise_sum(machine):
    features = list(zip(NUMBERS[0], VALUES, strict=False))
    interactions = (
        machine.factors[:, i] @ machine.factors[:, j] * x * y
        for (i, x), (j, y) in combinations(features, 2)
    )
    expected = sum(machine.weights[i] * x for i, x in features) + sum(interactions)
    assert machine.logits(NUMBERS, VALUES)[0][0] == pytest.approx(expected)


def test_gradients_match_finite_differences(machine, monkeypatch):
    monkeypatch.setattr(factorisation, "_WEIGHT_PENALTY", 0)
    monkeypatch.setattr(factorisation, "_FACTOR_PENALTY", 0)
    targets = np.array([1.0, 0.0])

    def compute_loss():
        logits = machine.logits(NUMBERS, VALUES)[0]
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    _, weight_grads, factor_grads = machine.gradients(NUMBERS, VALUES, targets)
    for parameter, gradient, index in (
        (machine.weights, weight_grads, 5),
        (machine.factors, factor_grads, (1, 5)),
    ):
        baseline_loss = compute_loss()
        parameter[index] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradient[index], rel=1e-3
        )


def test_loaded_model_matches_fitted_model_scores():
    texts = pa.array(
        [make_text(n, 50) if n % 2 else make_low_quality_text(n) for n in range(20)]
    )
    metadata = pa.array([[n % 3] for n in range(20)])
    batch = pa.record_batch(
        {
            "draw": range(20),
            "label": [0.0, 1.0] * 10,
            "text": texts,
            "metadata": metadata,
        }
    )
    train_batches = list(factorisation.examples([batch[:7], batch[7:]]))
    fitted = factorisation.FactorisationMachine(3).fit(
        pa.Table.from_batches(train_batches), 20
    )
    (parameters,) = factorisation.train(3, 20, train_batches)
    loaded = factorisation.FactorisationMachine(3).load(
        (row["name"], row["values"]) for row in parameters.to_pylist()
    )
    assert loaded.score(texts, metadata) == fitted.score(texts, metadata)
    assert (loaded.score(texts, metadata).to_numpy() > 0.5).tolist() == [
        False,
        True,
    ] * 10
    assert list(factorisation.train(3, 20, [])) == []


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    true_labels = dict(table_rows(data_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, data_dir).collect()
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert len(rows) == len(table_rows(data_dir, "documents", "doc_id"))
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    assert len(is_correct) > 20 and np.mean(is_correct) >= 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(input_dir, flipped_ids):
        rows = [
            (
                doc_id,
                make_text(doc_id, 50) if doc_id % 2 else make_low_quality_text(doc_id),
            )
            for doc_id in range(40)
        ]
        documents(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
        label_rows = (
            (doc_id, doc_id % 2 ^ (doc_id in flipped_ids)) for doc_id in range(40)
        )
        labels(spark, label_rows).write.parquet(f"{input_dir}/labels.parquet")
        return sorted(queries.quality_scores(spark, str(input_dir)).collect())

    baseline = compute_scores(tmp_path / "first", ())
    assert (
        compute_scores(
            tmp_path / "second", {row.doc_id for row in baseline if row.held_out}
        )
        == baseline
    )


def test_learns_nonlinear_feature_interaction(spark):
    rows = [(n, make_text(n, 20), "ab"[n % 2], "cd"[n // 2 % 2]) for n in range(400)]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, site string, section string"
    )
    true_labels = {n: int(n % 2 == n // 2 % 2) for n in range(400)}
    model = QualityModel.fit(
        docs_df,
        labels(spark, list(true_labels.items())[:300]),
        metadata=["site", "section"],
    )
    accepted_ids = {
        row.doc_id for row in model.accepted(docs_df.filter("doc_id >= 300")).collect()
    }
    assert accepted_ids == {n for n in range(300, 400) if true_labels[n]}


def test_handles_edge_case_documents_and_labels(spark):
    rows = edge_case_documents() + [
        (n, make_text(n, 50) if n % 2 else make_low_quality_text(n))
        for n in range(100, 160)
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    label_rows = [(n, n % 2) for n in range(100, 140)] + [
        (None, 1),
        (5, None),
        (1, 0),
        (1, 1),
        (999, 1),
    ]
    model = QualityModel.fit(
        docs_df, with_clashing_columns(labels(spark, label_rows)), max_rows=30
    )
    scores = docs_df.select("text", model.score()).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert len({(text or "", score) for text, score in scores}) == len(
        {text or "" for _, text in rows}
    )

    accepted_rows = model.accepted(
        docs_df.filter("doc_id BETWEEN 140 AND 160")
    ).collect()
    assert sorted(row.doc_id for row in accepted_rows) == list(range(141, 160, 2))
    assert preserves_clashing_columns(accepted_rows)


def test_accepts_all_documents_without_training_data(spark):
    model = QualityModel.fit(documents(spark, []), labels(spark, [(1, 0)]), metadata=[])
    assert (
        model.accepted(
            documents(spark, [(1, make_low_quality_text(1)), (2, None)])
        ).count()
        == 2
    )
    assert model.accepted(documents(spark, [])).collect() == []
