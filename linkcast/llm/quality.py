"""Document quality scoring with a factorisation machine."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    floor,
    length,
    lit,
    log2,
    octet_length,
    xxhash64,
)

from linkcast.llm.frames import materialize_lookup
from linkcast.llm.kernels import factorisation

ACCEPTANCE_THRESHOLD = 0.5


def text_metadata() -> list[Column]:
    """Return metadata features derived from ``text``: a log2 size bucket and an ASCII-only flag."""
    text = coalesce("text", lit(""))
    num_bytes = octet_length(text)
    return [floor(log2(num_bytes + 1)), num_bytes == length(text)]


@dataclass(frozen=True)
class QualityModel:
    """Models interactions among hashed words, text structure and categorical ``metadata``."""

    machine: factorisation.FactorisationMachine
    metadata: Sequence[Column | str]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        metadata: Sequence[Column | str] | None = None,
        max_rows: int = 20_000,
        rank: int = 8,
        num_steps: int = 400,
    ) -> "QualityModel":
        """Fit to the binary ``label_col`` using at most ``max_rows`` documents, sampled by hash.

        A single task gathers the sample and fits the model, returning only the parameters to the
        driver. Null ids and labels are dropped, and multiple labels for an id are averaged. With no
        labelled documents, the model scores every row 0.5 and therefore accepts all of them.
        """
        metadata = text_metadata() if metadata is None else metadata
        sampled_labels = (
            labels.select("doc_id", col(label_col).cast("double").alias("label"))
            .dropna()
            .groupBy("doc_id")
            .agg(avg("label").alias("label"))
            .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
            .orderBy(xxhash64("doc_id"))
            .limit(max_rows)
        )
        examples = (
            docs.select("doc_id", "text", _hash_metadata(metadata).alias("metadata"))
            .join(materialize_lookup(sampled_labels, "labelled-ids"), "doc_id")
            .withColumn("draw", xxhash64("doc_id", "text", "metadata"))
            .mapInArrow(factorisation.examples, factorisation.EXAMPLE_SCHEMA)
            .orderBy("draw")
            .limit(max_rows)
        )
        parameters = examples.coalesce(1).mapInArrow(
            partial(factorisation.train, rank, num_steps),
            factorisation.PARAMETER_SCHEMA,
        )
        return cls(
            factorisation.FactorisationMachine(rank).load(parameters.collect()),
            metadata,
        )

    def score(self) -> Column:
        """Return the probability of label 1 for a row's full ``text``, treating null as empty."""
        model = self.machine

        @arrow_udf("double")
        def predict_probability(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            return model.score(texts, metadata)

        return predict_probability("text", _hash_metadata(self.metadata))

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Score each row independently and keep those at or above 0.5, with columns unchanged."""
        return docs.filter(self.score() >= ACCEPTANCE_THRESHOLD)


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    hashes = (xxhash64(lit(index), column) for index, column in enumerate(metadata))
    return array(*hashes).cast("array<long>")
