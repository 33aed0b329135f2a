"""Pack tokenized documents into fixed-length training sequences."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    floor,
    from_json,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from linkcast.llm import pack_plan
from linkcast.llm.frames import MAX_BROADCAST_ROWS, materialize
from linkcast.llm.tokens import ID_BYTES, token_count

SEQUENCE_LENGTH = 2048
_SLOT_COLUMNS = ("length", "first_rank", "copies", "first_sequence", "first_offset")


def split_into_pieces(tokens: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Split ``doc_id, ids`` rows into ``doc_id, piece, start, length, ids`` rows.

    A document that fits in one sequence is not split. A longer one becomes pieces of ``capacity``
    tokens, of which only the first may be shorter. Rows with null or empty ``ids`` are dropped.
    """
    n_tokens = token_count(col("ids"))
    piece = col("piece")
    last_piece = floor((n_tokens - 1) / capacity)
    end = n_tokens - (last_piece - piece) * capacity
    start = greatest(end - capacity, lit(0))
    piece_indices = when(n_tokens > 0, sequence(lit(0), last_piece.cast("int")))
    return tokens.select("doc_id", "ids", explode(piece_indices).alias("piece")).select(
        "doc_id",
        "piece",
        start.alias("start"),
        (end - start).alias("length"),
        substring("ids", start * ID_BYTES + 1, (end - start) * ID_BYTES).alias("ids"),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, rows_per_group: int = 100_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, using as few sequences as possible.

    Spark counts the pieces of each ``length``, ``pack_plan`` turns that histogram into patterns,
    and the n-th piece of a length is assigned to the n-th slot for that length. Pieces are ranked
    in salted groups of at most roughly ``rows_per_group`` rows to avoid skew on common lengths.

    Sequence ids start at 0, and offsets are contiguous from 0. Every row is assigned, including
    duplicates and rows with a null id; empty input produces no sequences. Existing ``sequence_id``
    and ``offset`` columns are overwritten, and all others are preserved. Raises ``ValueError`` if a
    length is null or outside 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    materialized = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = _length_histogram(materialized, capacity)
    ranked = _rank_within_length(materialized, histogram, rows_per_group)

    matching_slot = element_at(
        F.filter("slots", lambda slot: slot["first_rank"] <= col("rank")), -1
    )
    assigned = ranked.join(
        _build_slots(spark, pack_plan.plan_packing(histogram)), "length"
    ).select("row", "length", "rank", matching_slot.alias("slot"))
    relative_rank = col("rank") - col("slot.first_rank")
    copies = col("slot.copies")
    return assigned.select(
        "row.*",
        (col("slot.first_sequence") + floor(relative_rank / copies)).alias(
            "sequence_id"
        ),
        (col("slot.first_offset") + relative_rank % copies * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and ``pieces`` metadata for attention masks."""
    contents = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(contents.alias("contents"))
        .select(
            "sequence_id",
            aggregate("contents.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            transform("contents", lambda piece: piece.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have a length outside 1 to {capacity}")
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    return histogram


def _rank_within_length(
    pieces: DataFrame, histogram: np.ndarray, rows_per_group: int
) -> DataFrame:
    """Return ``row``, ``length`` and a zero-based ``rank`` among rows of the same length."""
    skew_threshold = 2 * histogram.sum() // max(np.count_nonzero(histogram), 1)
    salt_counts = histogram // min(rows_per_group, skew_threshold + 1) + 1
    n_salts = from_json(lit(str(salt_counts.tolist())), "array<long>")[col("length")]
    salted = pieces.select(struct("*").alias("row"), "length").withColumn(
        "salt", pmod(xxhash64("row"), n_salts)
    )
    salt_window = Window.partitionBy("length").orderBy("salt")
    rank_offset = (F.sum("count").over(salt_window) - col("count")).alias("before")
    group_offsets = (
        salted.groupBy("length", "salt").count().select("length", "salt", rank_offset)
    )
    rank_in_group = row_number().over(
        Window.partitionBy("length", "salt").orderBy("row")
    )
    return (
        salted.withColumn("place", rank_in_group)
        .join(group_offsets, ["length", "salt"])
        .select("row", "length", (col("before") + col("place") - 1).alias("rank"))
    )


def _build_slots(
    spark: SparkSession, patterns: list[pack_plan.PackingPattern]
) -> DataFrame:
    """Build a lookup table from each length to the rank ranges assigned to each pattern."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for parts, repeats in patterns:
        offset = 0
        for length, copies in parts:
            slots.append((length, next_rank[length], copies, sequence_id, offset))
            next_rank[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    slot_table = spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
    sorted_slots = sort_array(collect_list(struct(*_SLOT_COLUMNS[1:]))).alias("slots")
    slots_by_length = slot_table.groupBy("length").agg(sorted_slots)
    return (
        broadcast(slots_by_length)
        if len(slots) <= MAX_BROADCAST_ROWS
        else slots_by_length
    )
