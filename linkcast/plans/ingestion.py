"""Jobs that ingest text files into typed tables and track rejected lines."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    md5,
    row_number,
    sha1,
    unhex,
    when,
)

from linkcast.file_kinds import CAPACITIES, FORECASTS, HISTORIES
from linkcast.links import FOLDER_KEYS, LABELLED_LINK_KEYS
from linkcast.operators import export_lines, saved_lines
from linkcast.sinks.parquet import write_table
from linkcast.sources.exports import read_export_header, read_export_lines
from linkcast.sources.saved import SavedFiles
from linkcast.workspace import new_folder


def ingest_exports(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse raw CSV exports into a typed table and quarantine invalid lines.

    A single pass writes three Parquet tables under ``output``: ``table=readings`` with the valid
    lines, ``table=quarantine`` with the text and location of short and malformed lines, and
    ``table=headers``. Returns one row per input line, with its ``verdict``.
    """
    classified_df = _classified_exports(spark, source)
    target_table = (
        when(export_lines.is_ok(), "readings")
        .when(col("verdict") == "header", "headers")
        .otherwise("quarantine")
    )
    routed_df = classified_df.withColumns(
        {"line": when(~export_lines.is_ok(), col("line")), "table": target_table}
    )
    written_df = write_table(
        routed_df, output or new_folder(spark, "ingested"), "table"
    )
    return written_df.drop("line", "table")


def audit_export_files(spark: SparkSession, source: str) -> DataFrame:
    """Audit export files for lines that would fail a strict run, and issues it would not detect.

    One row per file, with line counts by verdict. ``n_repeated`` counts valid lines that exactly
    duplicate an earlier line in the same or a preceding file; a rollup would double-count them.
    """
    counts = {"n_lines": F.count("*")} | {
        f"n_{verdict}": count_if(col("verdict") == verdict)
        for verdict in export_lines.VERDICTS
    }
    # Group valid lines by content hash. All other lines in a file share a single group.
    line_hash = when(export_lines.is_ok(), unhex(md5("line")))
    group_key = coalesce(line_hash, unhex(sha1("file_name"))).alias("group")
    is_first = row_number().over(Window.partitionBy("group").orderBy("file_name")) == 1
    return (
        _classified_exports(spark, source)
        .groupBy("file_name", group_key)
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min(when(export_lines.is_bad(), col("line_no"))).alias("first_bad_line"),
        )
        .withColumn("is_original", is_first & (col("n_ok") > 0))
        .groupBy("file_name")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            (F.sum("n_ok") - count_if("is_original")).alias("n_repeated"),
            F.min("first_bad_line").alias("first_bad_line"),
        )
        .withColumn("passes_strict", col("first_bad_line").isNull())
    )


def load_saved_outputs(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the history, forecast and threshold files of earlier runs into one typed Parquet table.

    ``source`` may contain tables, a directory tree or a job's output. One row per valid line;
    ``dataset`` is ``actual``, ``predict`` or ``capacity``.
    """
    read_lines = SavedFiles(spark, source).lines
    is_valid = saved_lines.has_valid_date_and_value()
    thresholds = saved_lines.saved_thresholds(
        read_lines(CAPACITIES), (*FOLDER_KEYS, *LABELLED_LINK_KEYS)
    )
    thresholds = thresholds.dropna(subset="threshold")
    dfs_by_kind = {
        HISTORIES: saved_lines.parse_history_lines(read_lines(HISTORIES)).filter(
            is_valid
        ),
        FORECASTS: saved_lines.parse_forecast_lines(read_lines(FORECASTS)).filter(
            is_valid
        ),
        CAPACITIES: thresholds.withColumns(
            {"line_no": lit(1), "value": col("threshold")}
        ),
    }
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (df.withColumn("dataset", lit(kind.name)) for kind, df in dfs_by_kind.items()),
    ).select(
        "dataset", "folder", "line_no", *LABELLED_LINK_KEYS, "model", "day", "value"
    )
    return write_table(combined_df, output or new_folder(spark, "saved-outputs"))


def _classified_exports(spark: SparkSession, source: str) -> DataFrame:
    lines = read_export_lines(spark, source)
    return export_lines.classify_lines(lines, read_export_header(spark, source))
