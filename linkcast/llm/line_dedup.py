"""Deduplicate repeated runs of lines across the corpus.

Content-defined chunking, with a rolling hash over line hashes, splits a passage the same way
wherever it appears. Chunks are then compared byte by byte.

Chunking alone would merge a passage's ends with the surrounding lines and miss short passages
entirely. Texts are therefore first split at every seam (the boundary between a pair of adjacent
lines) that occurs only once in the corpus. A duplicate chunk cannot contain a unique seam, so this
also excludes nearly all unique text from the comparison.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from linkcast.llm.frames import bind_once, document_key

_MODULUS = (1 << 31) - 1
_BASE = 1_000_003


def line_chunks(
    text: Column, window: int = 2, min_lines: int = 2, max_lines: int = 32
) -> Column:
    """Split a text into content-defined chunks that reproduce it when joined with newlines.

    A polynomial rolling hash covers the hashes of the last ``window`` lines. A chunk ends where the
    hash is a strict local minimum among lines less than ``min_lines`` away, so chunks have at least
    ``min_lines`` lines unless the text has fewer. A segment longer than ``max_lines`` with no such
    boundary, such as a run of identical lines, is split at fixed intervals. A null text produces
    one empty chunk.
    """
    if window < 1 or not 2 <= min_lines <= max_lines:
        raise ValueError("expected window >= 1 and 2 <= min_lines <= max_lines")

    def compute_rolling_hashes(line_hashes: Column) -> Column:
        def hash_window(_: Column, index: Column) -> Column:
            window_hashes = (
                coalesce(get(line_hashes, index - lag), lit(0)) for lag in range(window)
            )
            return reduce(lambda acc, x: (acc * _BASE + x) % _MODULUS, window_hashes)

        return transform(line_hashes, hash_window)

    def find_boundaries(rolling_hashes: Column) -> Column:
        n_lines = F.size(rolling_hashes)

        def is_boundary(end: Column) -> Column:
            neighbours = (
                end - 1 + sign * step
                for step in range(1, min_lines)
                for sign in (-1, 1)
            )
            minimum_checks = (
                get(rolling_hashes, end - 1) < get(rolling_hashes, i)
                for i in neighbours
            )
            in_bounds = end.between(min_lines, n_lines - min_lines)
            return (end == n_lines) | reduce(
                lambda a, b: a & b, minimum_checks, in_bounds
            )

        return F.filter(sequence(lit(1), n_lines), is_boundary)

    def build_chunks(lines: Column, ends: Column) -> Column:
        def split_segment(end: Column, index: Column) -> Column:
            segment_start = coalesce(get(ends, index - 1), lit(0))
            max_start = greatest(segment_start, end - min_lines)

            def build_chunk(start: Column) -> Column:
                size = when(start + max_lines > max_start, end - start).otherwise(
                    max_lines
                )
                return array_join(F.slice(lines, start + 1, size), "\n")

            return transform(
                sequence(segment_start, max_start, lit(max_lines)), build_chunk
            )

        return flatten(transform(ends, split_segment))

    def chunk_lines(lines: Column) -> Column:
        hashes = transform(lines, lambda line: pmod(xxhash64(line), lit(_MODULUS)))
        return bind_once(
            bind_once(bind_once(hashes, compute_rolling_hashes), find_boundaries),
            lambda ends: build_chunks(lines, ends),
        )

    return bind_once(_split_lines(text), chunk_lines)


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, min_lines: int = 2, max_lines: int = 32
) -> DataFrame:
    """Deduplicate chunks, keeping the first occurrence by ``doc_id`` and then position in the text.

    A passage is a run of lines with no unique seams and at least ``min_lines`` non-blank lines.
    Passages are split with ``line_chunks``; every other line becomes its own chunk.

    Returns every row with its ``text`` deduplicated, plus ``n_chunks``, ``n_chunks_removed`` and
    ``n_chars_removed``, which overwrite any columns of those names. Single-line and whitespace-only
    chunks are always kept, as are null and empty texts. Null ids sort first. Rows with the same id
    and text count as one document and get the same result. Empty input produces empty output.
    """
    key = document_key(col("doc_id"), col("text")).alias("key")
    texts = docs.select(key, "text")

    def chunk_segment(lines: Column) -> Column:
        is_passage = F.size(F.filter(lines, _is_non_blank)) >= min_lines
        passage_chunks = line_chunks(
            array_join(lines, "\n"), window, min_lines, max_lines
        )
        return when(is_passage, passage_chunks).otherwise(lines)

    # Both aggregations return only the positions to keep, so frequent chunks never skew a join.
    # Texts are shuffled separately from the other columns so both uses below reuse one shuffle.
    with_boundaries = texts.dropDuplicates(["key"]).join(
        _find_unique_boundaries(texts), "key", "left"
    )
    chunks = flatten(
        transform(_split_at_boundaries(col("text"), col("seams")), chunk_segment)
    )
    first_occurrences = (
        with_boundaries.select("key", posexplode(chunks).alias("number", "chunk"))
        .filter(_is_removable(col("chunk")))
        .groupBy(xxhash64("chunk"), col("chunk").cast("binary"))
        .agg(F.min(struct("key", "number")).alias("place"))
        .groupBy(col("place.key").alias("key"))
        .agg(collect_list("place.number").alias("first"))
    )
    chunk_indices = sequence(lit(0), F.size("chunks") - 1)
    removal_candidates = array_except(chunk_indices, coalesce("first", array()))
    flagged = (
        with_boundaries.join(first_occurrences, "key", "left")
        .withColumn("chunks", chunks)
        .withColumn(
            "removed",
            F.filter(removal_candidates, lambda i: _is_removable(col("chunks")[i])),
        )
    )

    retained_chunks = transform(
        array_except(chunk_indices, "removed"), lambda i: col("chunks")[i]
    )
    deduped_text = when(
        F.size("removed") > 0, array_join(retained_chunks, "\n")
    ).otherwise(col("text"))
    result_columns = {
        "text": col("shortened"),
        "n_chunks": F.size("chunks"),
        "n_chunks_removed": F.size("removed"),
        "n_chars_removed": coalesce(length("text") - length("shortened"), lit(0)),
    }
    deduped = flagged.withColumn("shortened", deduped_text).withColumns(result_columns)
    passthrough = docs.select(key, struct("*").dropFields("text").alias("row"))
    output_names = dict.fromkeys([*docs.columns, *result_columns])
    return passthrough.join(deduped, "key").select(
        *(
            col(name) if name in result_columns else col("row")[name].alias(name)
            for name in output_names
        )
    )


def _find_unique_boundaries(texts: DataFrame) -> DataFrame:
    """Return the corpus-unique ``seams`` per ``key``, each as the number of lines preceding it.

    A hash collision can only suppress a split. It never makes different chunks compare equal.
    """

    def hash_line_pairs(lines: Column) -> Column:
        next_lines = F.slice(lines, 2, F.size(lines))
        return transform(next_lines, lambda line, i: _seam_hash(lines[i], line))

    # Keep the position in separate numeric columns so Spark uses hash rather than sort aggregation.
    position_columns = ("doc_id", "text_hash", "number")
    is_unique = F.min(xxhash64(*position_columns)) == F.max(xxhash64(*position_columns))
    # A nullable hash would change the join key's type and force another shuffle of the texts.
    key = struct("doc_id", coalesce("text_hash", lit(0)).alias("text_hash"))
    return (
        texts.select(
            "key.*", posexplode(bind_once(_split_lines(col("text")), hash_line_pairs))
        )
        .toDF(*position_columns, "hash")
        .groupBy("hash")
        .agg(
            *(F.min(name).alias(name) for name in position_columns),
            is_unique.alias("is_unique"),
        )
        .filter("is_unique")
        .groupBy(key.alias("key"))
        .agg(sort_array(collect_list(col("number") + 1)).alias("seams"))
    )


def _split_at_boundaries(text: Column, boundaries: Column) -> Column:
    """Split a text at the ascending ``boundaries``, returning one array of lines per segment."""

    def slice_segments(lines: Column, ends: Column) -> Column:
        def get_segment(end: Column, index: Column) -> Column:
            start = coalesce(get(ends, index - 1), lit(0))
            return F.slice(lines, start + 1, end - start)

        return transform(ends, get_segment)

    def segment_lines(lines: Column) -> Column:
        segment_ends = array_append(coalesce(boundaries, array()), F.size(lines))
        return bind_once(segment_ends, lambda ends: slice_segments(lines, ends))

    return bind_once(_split_lines(text), segment_lines)


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _seam_hash(before: Column, after: Column) -> Column:
    return xxhash64(before, after)


def _is_non_blank(text: Column) -> Column:
    return text.rlike(r"\S")


def _is_removable(chunk: Column) -> Column:
    return chunk.contains("\n") & _is_non_blank(chunk)
