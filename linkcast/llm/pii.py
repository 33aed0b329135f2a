"""Weakly supervised PII detection, built only on Spark SQL functions.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on each
(``pii_kinds``). Spark counts the vote combinations over the whole corpus. From those counts,
expectation-maximisation estimates each labeler's accuracy per kind, and the resulting soft labels
train a span classifier (``label_model``), which Spark then applies as a column expression.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exp,
    flatten,
    greatest,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from linkcast.llm import label_model
from linkcast.llm.frames import bind_once, document_key, materialize
from linkcast.llm.pii_kinds import KINDS, PiiKind

# Assumed accuracy of each labeler before any votes are observed.
PRIOR_ACCURACY = {"regex": 0.9, "gazetteer": 0.75, "context": 0.9}
_NUM_SHAPES = 6
_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler ``accuracies`` and classifier ``weights`` for each PII kind."""

    accuracies: dict[str, dict[str, float]]
    weights: dict[str, list[float]]

    @classmethod
    def fit(cls, candidates: DataFrame) -> "SpanModel":
        """Fit on ``find_candidates`` output. Kinds with no candidates keep the prior accuracies."""
        num_labelers = len(PRIOR_ACCURACY)
        prior = np.array(list(PRIOR_ACCURACY.values()))
        # Collects at most 3 ** num_labelers * 2 ** _NUM_SHAPES rows per kind.
        feature_counts = sorted(
            candidates.groupBy("kind", "features").count().collect()
        )
        accuracies, weights = {}, {}
        for kind_index, kind in enumerate(KINDS):
            rows = [row for row in feature_counts if row["kind"] == kind_index]
            features = np.array([row["features"] for row in rows]).reshape(
                -1, num_labelers + _NUM_SHAPES
            )
            votes = features[:, :num_labelers]
            counts = np.array([row["count"] for row in rows])
            kind_accuracies = label_model.estimate_accuracies(votes, counts, prior)
            targets = label_model.posterior(votes, kind_accuracies)
            initial_weights = np.pad(
                label_model.log_odds(kind_accuracies), (0, _NUM_SHAPES)
            )
            accuracies[kind.name] = dict(zip(PRIOR_ACCURACY, kind_accuracies.tolist()))
            weights[kind.name] = label_model.fit_classifier(
                features, targets, counts, initial_weights
            ).tolist()
        return cls(accuracies, weights)

    def probability(self) -> Column:
        """Return the probability that a candidate span is PII."""
        weights = _dispatch_by_kind(lambda kind: lit(self.weights[kind.name]))
        terms = zip_with(weights, "features", lambda weight, feature: weight * feature)
        return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, x: acc + x)))


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return ``key, kind, start, end, is_base, features`` for every match of each PII pattern.

    ``kind`` is an index into ``KINDS``. ``features`` holds the three votes, then shape features.
    """
    text = coalesce("text", lit(""))

    def find_all_matches(has_digit: Column) -> Column:
        matches_by_kind = (
            when(
                has_digit | lit(not kind.needs_digit),
                _find_matches(text, kind_index, kind),
            )
            for kind_index, kind in enumerate(KINDS)
        )
        return flatten(array_compact(array(*matches_by_kind)))

    value = col("value")
    left_context = col("before")
    right_context = col("after")
    shape_features = (
        lit(True),
        length(value) >= 16,
        value.rlike("[ .-]"),
        left_context.rlike(r"[\p{L}0-9]\z") | right_context.rlike(r"[\p{L}0-9]"),
        left_context.rlike(r"[:=]\W*\z"),
        left_context.rlike(r"(?:^|[.!?\n])\s*\z"),
    )
    votes = _dispatch_by_kind(lambda kind: kind.votes(value, left_context))
    candidates = (
        docs.select(
            document_key(col("doc_id"), col("text")).alias("key"),
            inline(bind_once(text.rlike("[0-9]"), find_all_matches)),
        )
        .select(
            "key",
            "kind",
            "number",
            "gap",
            length(value).alias("length"),
            concat(votes, array(*shape_features).cast("array<int>")).alias("features"),
        )
        .distinct()
    )
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("key", "kind").orderBy("number")
    )
    is_base = _dispatch_by_kind(lambda kind: lit(kind.base)) & (col("features")[0] == 1)
    return candidates.select(
        "key",
        "kind",
        (end - col("length")).alias("start"),
        end.alias("end"),
        is_base.alias("is_base"),
        "features",
    )


def with_pii_spans(
    docs: DataFrame, model: SpanModel | None = None, threshold: float = 0.6
) -> DataFrame:
    """Add a ``spans`` column with ``start, end, kind, is_base, probability`` for each PII span.

    Offsets are in code points, ends are exclusive, and spans are sorted by start and then kind.
    Well-formed emails, IP addresses, cards and phone numbers are base spans and are always
    included. The classifier adds any other candidate with a probability of at least ``threshold``
    that overlaps no base span; if it is of a base kind, it is labelled ``possible_<kind>``. If
    ``model`` is omitted, one is fitted on ``docs``.

    Null or empty text has no spans. Duplicate rows count once in training, but each gets its
    spans, as do rows with a null id. Other columns are preserved; an existing ``spans`` column is
    replaced.
    """
    candidates = materialize(find_candidates(docs), "span-candidates")
    model = model or SpanModel.fit(candidates)
    kind_name = _dispatch_by_kind(
        lambda kind: when(
            lit(kind.base) & ~col("is_base"), f"possible_{kind.name}"
        ).otherwise(kind.name)
    )
    scored = candidates.withColumn("probability", model.probability())
    accepted = _drop_base_overlaps(
        scored.filter(col("is_base") | (col("probability") >= threshold))
    )
    span = struct("start", "end", kind_name.alias("kind"), "is_base", "probability")
    sorted_spans = sort_array(collect_list(struct("start", "kind", span.alias("span"))))
    spans_by_document = accepted.groupBy("key").agg(sorted_spans["span"].alias("spans"))

    join_key = document_key(col("doc_id"), col("text"))
    keyed_docs = docs.drop("spans").select(
        struct("*").alias("row"), join_key.alias("key")
    )
    return keyed_docs.join(spans_by_document, "key", "left").select(
        "row.*", coalesce("spans", array()).alias("spans")
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a ``[kind]`` placeholder, merging overlapping spans into one."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        with_placeholder = concat(acc["done"], gap, lit("["), span["kind"], lit("]"))
        redacted = when(span["start"] >= acc["end"], with_placeholder).otherwise(
            acc["done"]
        )
        return struct(
            redacted.alias("done"), greatest(acc["end"], span["end"]).alias("end")
        )

    def append_remaining_text(acc: Column) -> Column:
        return concat(acc["done"], substr(text, acc["end"] + 1))

    initial = struct(lit("").alias("done"), lit(0).cast("long").alias("end"))
    return aggregate(spans, initial, redact_span, append_remaining_text)


def _find_matches(text: Column, kind_index: int, kind: PiiKind) -> Column:
    """Return a kind's matches, each with the preceding gap length used to derive its offset."""

    def build_structs(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, index: struct(
                lit(kind_index).alias("kind"),
                index.alias("number"),
                length(gaps[index]).alias("gap"),
                value.alias("value"),
                right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(1)).alias("after"),
            ),
        )

    def build_if_nonempty(values: Column) -> Column:
        matches = bind_once(
            split(text, kind.pattern), lambda gaps: build_structs(values, gaps)
        )
        return when(size(values) > 0, matches)

    return bind_once(regexp_extract_all(text, lit(kind.pattern), 0), build_if_nonempty)


def _drop_base_overlaps(spans: DataFrame) -> DataFrame:
    """Drop non-base spans that overlap a base span."""
    is_base = col("is_base")
    by_document = Window.partitionBy("key")
    last_end = F.max(when(is_base, col("end"))).over(by_document.orderBy("start"))
    next_start = F.min(when(is_base, col("start"))).over(
        by_document.orderBy(desc("start"))
    )
    overlaps = (last_end > col("start")) | (next_start < col("end"))
    return spans.withColumn("is_kept", is_base | ~overlaps.eqNullSafe(True)).filter(
        "is_kept"
    )


def _dispatch_by_kind(build_expr: Callable[[PiiKind], Column]) -> Column:
    """Build a CASE expression on ``kind``. Only the matching branch is evaluated for each row."""
    cases = (
        (col("kind") == index, build_expr(kind)) for index, kind in enumerate(KINDS)
    )
    return reduce(lambda acc, case: acc.when(*case), cases, when(*next(cases)))
