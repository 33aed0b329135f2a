"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, struct, transform, xxhash64

from linkcast.paths import escape_glob
from linkcast.workspace import new_folder

MAX_BROADCAST_ROWS = 500_000
_SAMPLES_PER_RANGE = 64
_MAX_SAMPLES = 1_000_000


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    This truncates the lineage, survives executor loss and gives later plans accurate size stats.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def join_hint(materialized_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return ``broadcast`` if the row count is small enough, otherwise the identity function.

    Assumes narrow rows. The hint is valid for this DataFrame and any subset of it.
    """
    return broadcast if materialized_df.count() <= MAX_BROADCAST_ROWS else lambda df: df


def materialize_lookup(df: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow DataFrame for a broadcast join if small, or a shuffle join otherwise."""
    materialized_df = materialize(df, label)
    return join_hint(materialized_df)(materialized_df)


def exclude_doc_ids(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``, using null-safe equality."""
    ids = materialize_lookup(excluded_docs.select("doc_id").distinct(), "unwanted-ids")
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti")


def document_key(doc_id: Column, text: Column) -> Column:
    """Build a non-null join key that sorts by id and distinguishes texts with the same id."""
    return struct(doc_id.alias("doc_id"), xxhash64(text).alias("text_hash"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` uses it."""
    return transform(array(value), lambda bound: func(bound))[0]


def sample_id_boundaries(df: DataFrame, n_ranges: int) -> list[int]:
    """Return sorted ``doc_id`` boundaries that split the rows into ``n_ranges`` of similar size.

    As in Spark's range partitioning, the bounded sample only affects how balanced the ranges are.
    """
    sample_size = max(n_ranges, min(n_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES))
    sample = df.select("doc_id").dropna().orderBy(xxhash64("doc_id")).limit(sample_size)
    ids = sorted(row.doc_id for row in sample.collect())
    return (
        sorted({ids[len(ids) * k // n_ranges] for k in range(1, n_ranges)})
        if ids
        else []
    )
