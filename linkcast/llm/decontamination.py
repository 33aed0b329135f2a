"""Detect and remove documents that contain benchmark passages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from linkcast.llm.frames import bind_once, materialize, exclude_doc_ids
from linkcast.llm.phrase_index import PhraseIndex, extract_terms

WINDOW_WORDS = 10


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``item_id, phrase, terms`` for each item's sliding windows of ``window_words`` words.

    A shorter item yields a single window, and an item with no words yields none.
    """

    def build_windows(terms):
        last_start = greatest(size(terms) - window_words + 1, lit(1))
        starts = when(size(terms) > 0, sequence(lit(1), last_start))
        return transform(starts, lambda start: F.slice(terms, start, window_words))

    windows = benchmark.select(
        "item_id",
        explode(bind_once(extract_terms(col("text")), build_windows)).alias("terms"),
    )
    return windows.select(
        "item_id", xxhash64("terms").alias("phrase"), "terms"
    ).distinct()


def detect_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, spans, items, contaminated`` for each indexed row.

    ``n_hit`` counts the words covered by a match of any benchmark window. ``spans`` holds the
    contiguous ranges of those words (zero-based, end-exclusive), and ``items`` the matched item ids
    as sorted strings. ``slack`` allows a window's words to shift by up to that many positions.

    Null and empty texts have no words and are never contaminated; an empty benchmark flags nothing.
    Duplicate rows and rows with null ids are preserved. An item with a null id still matches words
    but is omitted from ``items``.
    """
    windows = materialize(benchmark_windows(benchmark, window_words), "windows")
    matches = materialize(
        index.search(windows.select("phrase", "terms").distinct(), slack), "matches"
    )
    items = (
        matches.select("doc", "phrase")
        .join(windows, "phrase")
        .groupBy("doc")
        .agg(sort_array(collect_set(col("item_id").cast("string"))).alias("items"))
    )
    report = (
        index.documents()
        .join(_merge_match_spans(matches), "doc", "left")
        .join(items, "doc", "left")
    )

    def clip_span(span):
        start = greatest(span["start"], lit(0))
        end = least(span["end"], col("n_words"))
        return struct(start.cast("long").alias("start"), end.alias("end"))

    spans = coalesce(transform("runs", clip_span), array())
    n_hit = aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )
    return report.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        coalesce("items", array()).alias("items"),
        col("runs").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Drop the rows of ``docs`` whose ids ``detect_contamination`` flags, keeping all columns."""
    report = detect_contamination(PhraseIndex.build(docs), benchmark, **match_options)
    return exclude_doc_ids(docs, report.filter("contaminated"))


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent match spans within each document."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end", "phrase")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("end", col("start") + col("length"))
        .withColumn("is_new", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("run", count_if("is_new").over(doc_window))
        .groupBy("doc", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("runs"))
    )
