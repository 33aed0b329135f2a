"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is materialized to shared
storage and read back, so executor loss never triggers recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from linkcast.functions.projection import pushdown_barrier
from linkcast.llm.decontamination import drop_contaminated
from linkcast.llm.frames import materialize
from linkcast.llm.jaccard_join import JaccardJoin
from linkcast.llm.line_dedup import remove_repeated_chunks
from linkcast.llm.quality import QualityModel
from linkcast.llm.queries import packing_layout, training_labels
from linkcast.llm.tables import read_repartitioned, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table in ``sf_dir``.

    Null text is treated as empty. If there are no labels, all rows are kept.
    """
    return QualityModel.fit(docs, training_labels(spark, sf_dir)).accepted(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove chunks of lines that appear earlier in the corpus, and update ``n_chars``.

    Documents emptied by deduplication are dropped. Those already null or empty are kept.
    """
    nested = docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))
    is_changed = col("n_chunks_removed") > 0
    dedup_cols = pushdown_barrier(
        text=col("text"), n_chunks_removed=col("n_chunks_removed")
    )
    cleaned = remove_repeated_chunks(nested).select("rest", dedup_cols)
    cleaned = cleaned.filter(~is_changed | (col("text") != ""))
    n_chars = when(is_changed, length("text")).otherwise(col("rest.n_chars"))
    updated_cols = {"text": col("text"), "n_chars": n_chars}
    return cleaned.select(
        *(
            updated_cols.get(name, col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Rows with no words or a null ID are not clustered and are always kept.
    """
    return JaccardJoin().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with the ``benchmark`` table in ``sf_dir``.

    Rows with the same ID are dropped together. Null or empty text never counts as contaminated.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences. Null or empty text yields a single EOS token."""
    return packing_layout(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields no rows."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
