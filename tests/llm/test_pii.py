"""All names, addresses, numbers and keys in these tests are synthetic."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from linkcast.llm import label_model, pii, queries
from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    documents,
    preserves_clashing_columns,
    edge_case_documents,
    executed_plan,
    table_rows,
    with_clashing_columns,
)

PIECES = [
    *"a . @ - + ( ) 0 7 255 256 007 é 😀 _ %".split(),
    " ",
    "\n",
    "jo.e+x@mail.example.com",
    "10.0.0.1",
    "4111 1111 1111 1111",
    "3056-930902-5904",
    "+1 (212) 555-0100",
]
EXTENDED_PII_CASES = [
    (
        "Write to jo [at] example [dot] org today",
        "spelled_email",
        "jo [at] example [dot] org",
    ),
    ("Call (212) 555-0100 now", "local_phone", "(212) 555-0100"),
    ("her SSN is 123-45-6789.", "national_id", "123-45-6789"),
    ("pay to DE89 3704 0044 0532 0130 00 soon", "iban", "DE89 3704 0044 0532 0130 00"),
    (
        'token = "0123456789abcdef0123456789abcdef"',
        "secret",
        "0123456789abcdef0123456789abcdef",
    ),
    ("she lives at 12 Maple Street in town", "address", "12 Maple Street"),
    ("Dear Jane Example, thank you", "name", "Jane Example"),
    ("my card number 4111 1111 1111 1112", "possible_card", "4111 1111 1111 1112"),
]
CLEAN_TEXTS = [
    "fixed in commit 0123456789abcdef0123456789abcdef01234567",
    "order 212 555 0100 has shipped",
    "Licensed under the Apache License, Version 2.0.",
    "serial 9807915762804491 and build 300.1.2.3",
]


def base_spans(row):
    return [(span.kind, span.start, span.end) for span in row.spans if span.is_base]


def test_base_spans_match_brute_force(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 25))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "0000000000000000001.2.3.4",
    ]
    rows = pii.with_pii_spans(documents(spark, enumerate(texts))).collect()
    assert {row.text: base_spans(row) for row in rows} == {
        text: brute_force.base_spans(text) for text in texts
    }
    assert {span.kind for row in rows for span in row.spans} >= set(
        brute_force.BASE_KINDS
    )


def test_classifier_detects_extended_pii_without_false_positives(spark):
    texts = (
        [text for text, *_ in EXTENDED_PII_CASES]
        + CLEAN_TEXTS
        + ["phone +1 (212) 555-0100"]
    )
    rows = pii.with_pii_spans(documents(spark, enumerate(texts))).collect()
    extended_spans = [
        (r.text, s.kind, r.text[s.start : s.end])
        for r in rows
        for s in r.spans
        if not s.is_base
    ]
    assert sorted(extended_spans) == sorted(EXTENDED_PII_CASES)


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.6, 0.8])
    y_true = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 3)) < accuracies, y_true, -y_true)
    votes *= rng.random(votes.shape) < 0.8
    estimated = label_model.estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True), np.full(3, 0.7)
    )
    assert estimated == pytest.approx(accuracies, abs=0.03)

    # A feature that no labeler uses lets the classifier predict when all labelers abstain.
    features = np.hstack(
        [votes, np.where(rng.random(y_true.shape) < 0.9, y_true, -y_true)]
    )
    targets = label_model.posterior(votes, estimated)
    weights = label_model.fit_classifier(
        features[:, 3:], targets, np.ones(len(votes)), np.zeros(1)
    )
    assert weights[0] > 0.5


def test_fitted_model_redacts_unseen_texts(spark):
    model = pii.SpanModel.fit(
        pii.find_candidates(
            documents(spark, enumerate(text for text, *_ in EXTENDED_PII_CASES))
        )
    )
    docs_df = documents(
        spark,
        [
            (1, "😀 a@example.com, 1.2.3.4@example.org or 10.0.0.1!"),
            (2, None),
            (3, "x"),
        ],
    )
    redacted_df = pii.with_pii_spans(docs_df, model).select(
        "doc_id", pii.redact_spans(col("text"), col("spans"))
    )
    assert sorted(redacted_df.collect()) == [
        (1, "😀 [email], [email] or [ip]!"),
        (2, None),
        (3, "x"),
    ]


def test_handles_long_repetitive_texts_and_many_matches(spark):
    texts = [
        "a" * 200_000,
        "1" * 200_000,
        "1 " * 100_000,
        "+" + "1-" * 100_000,
        "x@" + "a." * 50_000,
    ]
    texts += ["10.0.0.1, " * 20_000, "a-" * 100_000 + "1"]
    rows = sorted(pii.with_pii_spans(documents(spark, enumerate(texts))).collect())
    assert [len(base_spans(row)) for row in rows] == [0, 0, 0, 0, 1, 20_000, 0]
    assert base_spans(rows[5])[-1] == ("ip", 199_990, 199_998)


def test_handles_edge_case_documents(spark):
    rows = [
        *edge_case_documents(),
        *[(8, "at 10.0.0.1")] * 2,
        (8, "a@example.com"),
        (None, "or a@example.com"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "spans", lit("old")
    )
    actual = pii.with_pii_spans(docs_df).collect()
    assert to_multiset((row.doc_id, *base_spans(row)) for row in actual) == to_multiset(
        (doc_id, *brute_force.base_spans(text)) for doc_id, text in rows
    )
    assert preserves_clashing_columns(actual)
    assert "Python" not in executed_plan(pii.find_candidates(docs_df))
    assert pii.with_pii_spans(documents(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, data_dir):
    expected = []
    for doc_id, text in table_rows(data_dir, "documents", "doc_id", "text"):
        spans = brute_force.base_spans(text)
        counts = (
            sum(span[0] == kind for span in spans) for kind in brute_force.BASE_KINDS
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert to_multiset(
        queries.personal_data(spark, data_dir).drop("spans").collect()
    ) == to_multiset(expected)
