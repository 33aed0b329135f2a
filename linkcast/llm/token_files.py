"""Read and write token ids as Huffman-coded binary shards, sorted by document id.

A directory holds the shard files (see ``kernels.shards``) and a ``manifest`` table that lists their
frames. Each task attempt writes its own file, and Spark commits the manifest last, so readers
never see partial output from a lost executor or an incomplete job.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linkcast.llm.frames import sample_id_boundaries, materialize
from linkcast.llm.kernels import huffman, shards
from linkcast.parallelism import task_count
from linkcast.paths import glob_exists, escape_glob, qualify_path

_MAX_TOKEN_OFFSET = (1 << 63) - 1


def write_token_files(
    tokens: DataFrame,
    path: str,
    max_bits: int = 18,
    block_tokens: int = 256,
    shard_tokens: int = 32 << 20,
    frame_bytes: int = 1 << 20,
) -> None:
    """Write ``doc_id, ids`` rows to a directory that does not already contain token files.

    A single Huffman code, of at most ``max_bits`` per token, is built from global token counts.
    Documents are encoded before sorting, so the shuffle moves compressed bytes. A null ``doc_id``
    sorts first, and rows with a duplicate ``doc_id`` are all kept, ordered by their encoded bytes.
    Null ``ids`` are stored as an empty sequence, and empty input reads back as an empty DataFrame.
    """
    spark = tokens.sparkSession
    path = qualify_path(spark, path)
    if glob_exists(spark, f"{escape_glob(path)}/manifest"):
        raise FileExistsError(f"{path} already holds token files")
    staged = materialize(tokens.select(col("doc_id").cast("long"), "ids"), "tokens")
    counts = count_token_ids(staged)
    codec = huffman.HuffmanCode(huffman.code_lengths(counts, max_bits), block_tokens)

    target_shards = max(
        math.ceil(counts.sum() / shard_tokens), spark.sparkContext.defaultParallelism
    )
    boundaries = np.array(sample_id_boundaries(staged, target_shards), np.int64)
    written_frames = (
        staged.mapInArrow(
            partial(shards.encode, codec, boundaries), shards.ENCODED_SCHEMA
        )
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("doc_id", "payload", "n_tokens")
        .mapInArrow(
            partial(shards.write_shard, codec, path, frame_bytes), shards.FRAME_SCHEMA
        )
    )
    frames = materialize(written_frames, "frames")

    # The unpartitioned window for this running total only processes one row per shard file.
    shard_offset = F.sum("total").over(Window.orderBy("shard")) - col("total")
    totals = frames.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    manifest = frames.join(
        totals.select("shard", shard_offset.alias("earlier")), "shard"
    ).select(
        "file",
        "offset",
        "size",
        "n_docs",
        "n_tokens",
        (col("earlier") + col("before")).alias("start"),
    )
    manifest.write.parquet(f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, stop: int = _MAX_TOKEN_OFFSET
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset) and ``ids`` for each stored document.

    If ``start`` or ``stop`` is given, only that range of the token stream is returned, and only the
    blocks that overlap it are decoded. A corrupt frame raises an error.
    """
    path = qualify_path(spark, path)
    frames = spark.read.parquet(f"{escape_glob(path)}/manifest").filter(
        (col("start") < stop) & (col("start") + col("n_tokens") >= start)
    )
    read_frames = partial(shards.read_frames, path, range(start, stop))
    return frames.repartition(task_count(spark)).mapInArrow(
        read_frames, shards.DOCUMENT_SCHEMA
    )


def count_token_ids(tokens: DataFrame) -> np.ndarray:
    """Return token counts as an array indexed by token id, bounded by the vocabulary size."""
    partial_counts = tokens.select("ids").mapInArrow(
        shards.count_ids, "id long, count long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    ids = totals["id"].to_numpy()
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals["count"].to_numpy()
    return counts
