"""A positional inverted index and phrase search, built only on Spark SQL functions.

The index is a table of postings: ``term``, ``doc`` and ``position``. Like a search engine segment,
each file holds the postings of its own documents sorted by term, so indexing needs no shuffle and
frequent terms are distributed across all files. Terms are 64-bit hashes of words.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

from linkcast.llm.frames import join_hint, materialize_lookup, materialize
from linkcast.paths import escape_glob
from linkcast.workspace import new_folder

# ASCII alphanumerics and all non-ASCII characters. Java is slow to match negated ranges.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"

_MATCH_COLUMNS = ("phrase", "length", "doc", "start")


def extract_terms(text: Column) -> Column:
    """Return the text's terms in order, lowercasing only A-Z. Null text gives an empty array."""
    return transform(_words(text), _normalise_term)


@dataclass(frozen=True)
class PhraseIndex:
    """The persisted postings of a corpus. ``doc`` is a surrogate key, independent of ``doc_id``."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, index_dir: str | None = None) -> "PhraseIndex":
        """Index every word of ``text`` into a new ``index_dir``, by default in the workspace."""
        spark = docs.sparkSession
        index_dir = index_dir or new_folder(spark, "postings")
        # End each document with a null-term sentinel posting that stores its id and length.
        terminated_words = concat(_words(col("text")), array(lit(None).cast("string")))
        is_sentinel = col("word").isNull()
        (
            docs.select("doc_id", "text", monotonically_increasing_id().alias("doc"))
            .select(
                "doc_id", "doc", posexplode(terminated_words).alias("position", "word")
            )
            .select(
                when(~is_sentinel, _normalise_term(col("word"))).alias("term"),
                "doc",
                "position",
                when(is_sentinel, col("doc_id")).alias("doc_id"),
            )
            .sortWithinPartitions("term")
            .write.parquet(index_dir, compression="zstd")
        )
        return cls.open(spark, index_dir)

    @classmethod
    def open(cls, spark: SparkSession, index_dir: str) -> "PhraseIndex":
        """Load an existing index from ``index_dir``."""
        return cls(spark.read.parquet(escape_glob(index_dir)))

    def documents(self) -> DataFrame:
        """Return ``doc``, ``doc_id`` and ``n_words`` for every indexed row."""
        sentinels = self.postings.filter(col("term").isNull())
        return sentinels.select(
            "doc", "doc_id", col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``phrase, length, doc, start`` for every occurrence of each phrase.

        ``phrases`` has a unique integer ``phrase`` and its ``terms``; an empty phrase matches
        nothing. A nonzero ``slop`` enables proximity search: the phrase's rarest term anchors
        ``start``, and each other term may be up to ``slop`` words from its expected position.

        Shifting a posting list by its term's offset gives the phrase's candidate start positions.
        The two shortest lists are intersected first. That leaves so few documents that the long
        lists of frequent terms are filtered during the scan and never shuffled in full.
        """
        ranked_terms = materialize(self._rarest_first(phrases), "phrase-terms")
        hint = join_hint(ranked_terms)
        rank = col("rank")
        start = (col("position") - col("offset")).alias("start")
        matches = self.postings.join(hint(ranked_terms.filter(rank == 1)), "term")
        matches = matches.select("phrase", "length", "doc", start)
        for num_checked, rank_filter in ((1, rank == 2), (2, rank > 2)):
            matches = materialize(matches, "phrase-starts")
            complete = matches.filter(col("length") <= num_checked)
            match_counts = self._confirmed(
                matches, ranked_terms.filter(rank_filter), hint, slop
            )
            num_required = lit(1) if num_checked == 1 else col("length") - num_checked
            matches = complete.union(
                match_counts.filter(col("found") == num_required).select(
                    *_MATCH_COLUMNS
                )
            )
        return matches

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return one row per phrase term, ranked by ascending corpus frequency."""
        query_terms = phrases.select(
            "phrase",
            size("terms").alias("length"),
            posexplode("terms").alias("offset", "term"),
        )
        vocabulary = materialize_lookup(
            query_terms.select("term").distinct(), "vocabulary"
        )
        counts = (
            self.postings.join(vocabulary, "term", "left_semi").groupBy("term").count()
        )
        by_frequency = Window.partitionBy("phrase").orderBy(
            asc_nulls_first("count"), "offset"
        )
        return query_terms.join(counts, "term", "left").select(
            "phrase",
            "length",
            "offset",
            "term",
            row_number().over(by_frequency).alias("rank"),
        )

    def _confirmed(
        self, matches: DataFrame, query_terms: DataFrame, hint: Callable, slop: int
    ) -> DataFrame:
        """Count the ``query_terms`` at their expected positions in each match, as ``found``."""
        candidate_docs = materialize_lookup(
            matches.select("doc").distinct(), "live-documents"
        )
        postings = self.postings.join(
            hint(query_terms.select("term").distinct()), "term", "left_semi"
        )
        postings = postings.join(candidate_docs, "doc", "left_semi")
        position = col("start") + col("offset")
        probes = matches.join(hint(query_terms), ["phrase", "length"]).withColumn(
            "position",
            explode(sequence(position - slop, position + slop)) if slop else position,
        )
        hits = probes.join(postings, ["doc", "position", "term"], "left_semi")
        count = count_distinct("offset") if slop else F.count("offset")
        return hits.groupBy(*_MATCH_COLUMNS).agg(count.alias("found"))


def _words(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def _normalise_term(word: Column) -> Column:
    """Lowercase A-Z and hash. ``lower`` is faster, but would also change non-ASCII letters."""
    is_ascii = octet_length(word) == length(word)
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return xxhash64(when(is_ascii, lower(word)).otherwise(translated))
