"""Read and write WARC archives with random access to records.

An archive compressed as a single gzip stream is not splittable: one task must read it
sequentially. ``normalise_archives`` decompresses such a file once and rewrites each record as a
separate gzip member, with a sidecar offset index. ``read_records`` can then read any subset of
records in parallel.
"""

import string
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    decode,
    left,
    length,
    lit,
    lpad,
    md5,
    regexp_extract,
    regexp_replace,
    sha2,
    shiftright,
    substr,
    substring,
    substring_index,
    translate,
    when,
)

from linkcast.llm.frames import materialize_lookup, materialize
from linkcast.llm.kernels import warc_stream
from linkcast.parallelism import task_count
from linkcast.paths import escape_glob, make_folder, qualify_path

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the ``source`` path of each file in a folder or glob without reading its contents."""
    return (
        spark.read.format("binaryFile").load(path).select(col("path").alias("source"))
    )


def normalise_archives(
    sources: DataFrame, folder: str, gzip_level: int = 6
) -> DataFrame:
    """Rewrite each source file as an indexed archive in ``folder`` and return a per-file report.

    ``source`` holds fully qualified paths to single-stream gzip, multi-stream gzip or uncompressed
    files. Null paths are skipped and repeated paths are deduplicated. Record bytes and order are
    preserved.

    The report has ``source, archive, n_records, error``. For a corrupt file, the complete records
    before the corruption are kept and ``error`` describes the failure.

    Task and job retries are idempotent: output names and bytes depend only on the source, and a
    sidecar becomes visible only after its archive.
    """
    spark = sources.sparkSession
    make_folder(spark, folder)
    archive_name = concat(left(sha2("source", 256), lit(32)), lit(".warc.gz"))
    files = materialize(sources.select("source").dropna().distinct(), "archive-sources")
    rewrite = partial(warc_stream.normalise, qualify_path(spark, folder), gzip_level)
    report = (
        files.select("source", archive_name.alias("archive"))
        .repartition(max(min(files.count(), 16 * task_count(spark)), 1))
        .mapInArrow(rewrite, warc_stream.REPORT_SCHEMA)
    )
    return materialize(report, "archive-report")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's sidecar indexes: ``archive, offset, length, record_id, record_type, uri``."""
    reader = spark.read.schema(warc_stream.INDEX_SCHEMA)
    return reader.json(
        escape_glob(folder),
        pathGlobFilter=f"*{warc_stream.INDEX_SUFFIX}",
        mode="FAILFAST",
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read ``archive, offset, headers, block`` for any subset of the rows from ``read_index``.

    Header names are lowercased. Adjacent records go to the same partition and are read together.
    """
    spark = index.sparkSession
    return (
        index.select("archive", "offset", "length")
        .repartition(task_count(spark), "archive", shiftright("offset", 16))
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(
            partial(warc_stream.fetch, qualify_path(spark, folder)),
            warc_stream.RECORD_SCHEMA,
        )
    )


def build_page_records(
    pages: DataFrame, min_dedup_bytes: int = 0, date: datetime | None = None
) -> DataFrame:
    """Return ``page_id`` and a binary WARC ``record`` for each ``page_id, url, html`` row.

    Identical payloads of at least ``min_dedup_bytes`` are deduplicated: the page with the largest
    id becomes the response, and the others become revisits that refer to it. Duplicate rows get
    identical records. A null id sorts lowest, null ``html`` is treated as empty, and a null ``url``
    becomes ``about:blank``. Ids are stored in the extension fields ``WARC-Page-ID`` and
    ``WARC-Refers-To-Page-ID``. Other columns are ignored.
    """
    payload = coalesce("html", lit("")).cast("binary")
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    duplicates = (
        hashed.filter(length("payload") >= min_dedup_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    http_header = _encode_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    warc_header = _encode_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("page_id"),
            "WARC-Date": lit(
                f"{(date or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
            ),
            "WARC-Target-URI": regexp_replace(
                coalesce("url", lit("about:blank")), r"\s", "%20"
            ),
            "WARC-Payload-Digest": concat(lit("sha1:"), sha1_to_base32(col("sha1"))),
            "WARC-Page-ID": col("page_id"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, _record_id("original")),
            "WARC-Refers-To-Page-ID": when(is_revisit, col("original")),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": length("block"),
        },
    )
    return (
        hashed.join(materialize_lookup(duplicates, "repeated-payloads"), "sha1", "left")
        .withColumn(
            "block",
            when(is_revisit, http_header).otherwise(concat(http_header, "payload")),
        )
        .select(
            "page_id", concat(warc_header, "block", lit(_BLANK_LINE)).alias("record")
        )
    )


def read_pages(records: DataFrame) -> DataFrame:
    """Extract pages from the response and revisit records returned by ``read_records``.

    Returns ``page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to``. For a
    response, the size and digest are computed from the payload. A revisit has no payload, so both
    come from its headers and describe the payload it refers to.
    """
    headers, block = col("headers"), col("block")
    is_response = headers["warc-type"] == "response"
    # ISO-8859-1 maps each byte to one character, so character offsets equal byte offsets.
    http_header = regexp_extract(decode(block, "ISO-8859-1"), r"(?s)\A.*?\r?\n\r?\n", 0)
    payload = when(is_response, substr(block, length("http") + 1))
    declared_bytes = regexp_extract(
        "http", r"(?im)^content-length: *(\d+)", 1
    ).try_cast("long")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return (
        records.filter(headers["warc-type"].isin("response", "revisit"))
        .select("headers", "block", http_header.alias("http"))
        .withColumn("payload", payload)
        .withColumn("sha1", F.sha1("payload"))
        .select(
            headers["warc-page-id"].try_cast("long").alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            "payload",
            coalesce(length("payload"), declared_bytes).alias("payload_bytes"),
            coalesce(sha1_to_base32(col("sha1")), declared_digest).alias(
                "payload_digest"
            ),
            headers["warc-type"].alias("record_type"),
            headers["warc-refers-to-page-id"].try_cast("long").alias("refers_to"),
        )
    )


def sha1_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 to RFC 4648 base32. Every ten hex digits map to eight base32 digits."""
    groups = (
        lpad(conv(substring(sha1, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)
    )
    digits = string.digits + string.ascii_uppercase[:22]
    return translate(concat(*groups), digits, string.ascii_uppercase + "234567")


def _encode_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Encode header lines as bytes, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(
        concat_ws("\r\n", lit(start_line), *lines).cast("binary"), lit(_BLANK_LINE)
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    digest = md5(concat_ws("/", page_id_col, "sha1"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
