"""Corpus table readers. Each table is a ``NAME.parquet`` file or directory in the data directory.

* ``documents``: doc_id, text, lang, source, n_chars
* ``labels``: doc_id, quality and toxic (0 or 1), for a subset of the documents
* ``benchmark``: item_id and text of the test items that training data must not contain
* ``pages``: page_id, url, html
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table without repartitioning it."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table for costly per-row work, shuffling only if it has fewer splits than cores."""
    df = read_table(spark, data_dir, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores)
