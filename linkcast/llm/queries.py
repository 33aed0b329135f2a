"""Queries that run the corpus operators on a data directory's full tables with default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from linkcast.llm import packing, pii
from linkcast.llm.decontamination import detect_contamination
from linkcast.llm.html_extraction import extract_main_text
from linkcast.llm.jaccard_join import JaccardJoin
from linkcast.llm.line_dedup import remove_repeated_chunks
from linkcast.llm.phrase_index import PhraseIndex
from linkcast.llm.pii_kinds import KINDS
from linkcast.llm.quality import ACCEPTANCE_THRESHOLD, QualityModel
from linkcast.llm.tables import read_repartitioned, read_table
from linkcast.llm.token_files import read_token_files, write_token_files
from linkcast.llm.tokens import token_count, tokenize
from linkcast.workspace import new_folder


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, adverts and comments."""
    extracted = extract_main_text(read_repartitioned(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "confidence")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by benchmark 10-grams."""
    index = PhraseIndex.build(read_repartitioned(spark, data_dir, "documents"))
    return detect_contamination(index, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout set used to measure accuracy."""
    return (crc32(doc_id.cast("string")) % 3).eqNullSafe(1)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a text-only model trained without the holdout labels."""
    docs = read_repartitioned(spark, data_dir, "documents")
    score = QualityModel.fit(docs, training_labels(spark, data_dir)).score()
    scored = docs.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence of each."""
    return remove_repeated_chunks(
        read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_layout(read_repartitioned(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return the packed pieces of ``docs``, with their token ids replaced by a checksum."""
    pieces = packing.split_into_pieces(tokenize(docs))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    groups = JaccardJoin().components(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "class_id")


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as Huffman-coded token files and read back a per-document summary."""
    output_dir = output_dir or new_folder(spark, "token-files")
    write_token_files(
        tokenize(read_repartitioned(spark, data_dir, "documents")), output_dir
    )
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        token_count(col("ids")).alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the base spans."""

    def format_spans(spans_col: str) -> Column:
        entries = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    annotated = pii.with_pii_spans(
        read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
    )
    return annotated.withColumn(
        "base", F.filter("spans", lambda span: span["is_base"])
    ).select(
        "doc_id",
        *(
            count_base_spans(kind.name).alias(f"n_{kind.name}")
            for kind in KINDS
            if kind.base
        ),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
