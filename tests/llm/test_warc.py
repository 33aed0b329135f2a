import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest

from linkcast.llm import warc
from tests.llm.support import to_multiset, with_clashing_columns


def record(record_id, block):
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n"
        f"WARC-Target-URI: http://example.org/é{record_id}\r\nNote: folded\r\n  line\r\n"
        f"content-length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


BLOCKS = [
    b"",
    b"\r\n\r\n" + record(99, b"inner"),
    random.Random(0).randbytes(3 << 20),
    b"\x1f\x8bend",
]
RECORDS = [record(record_id, block) for record_id, block in enumerate(BLOCKS)]


def run_normalisation(spark, tmp_path, **files):
    input_dir = tmp_path / "in 100%+"
    output_dir = tmp_path / "out [1]"
    input_dir.mkdir(exist_ok=True)
    for name, content in files.items():
        (input_dir / name).write_bytes(content)
    report_df = warc.normalise_archives(
        warc.list_archives(spark, str(input_dir)), str(output_dir)
    )
    return {Path(row.source).name: row for row in report_df.collect()}, output_dir


def test_writes_each_record_as_indexed_gzip_member(spark, tmp_path):
    warc_bytes = b"".join(RECORDS)
    multi_member_gzip = gzip.compress(warc_bytes[:300]) + gzip.compress(
        warc_bytes[300:]
    )
    report, output_dir = run_normalisation(
        spark,
        tmp_path,
        one=gzip.compress(warc_bytes),
        two=multi_member_gzip,
        plain=warc_bytes,
    )
    index = warc.read_index(spark, str(output_dir)).orderBy("offset").collect()
    assert [(row.n_records, row.error) for row in report.values()] == [(4, None)] * 3
    for row in report.values():
        archive = (output_dir / row.archive).read_bytes()
        entries = [entry for entry in index if entry.archive == row.archive]
        assert gzip.decompress(archive) == warc_bytes
        assert [
            gzip.decompress(archive[e.offset : e.offset + e.length]) for e in entries
        ] == RECORDS

    first_run_files = {path: path.read_bytes() for path in output_dir.iterdir()}
    run_normalisation(spark, tmp_path)
    assert {path: path.read_bytes() for path in output_dir.iterdir()} == first_run_files


def test_reads_selected_records_via_index(spark, tmp_path):
    _, output_dir = run_normalisation(
        spark, tmp_path, one=gzip.compress(b"".join(RECORDS))
    )
    selected_df = warc.read_index(spark, str(output_dir)).filter(
        "uri != 'http://example.org/é2'"
    )
    rows = warc.read_records(selected_df, str(output_dir)).orderBy("offset").collect()
    assert [row.block for row in rows] == [*BLOCKS[:2], BLOCKS[3]]
    assert {row.headers["note"] for row in rows} == {"folded line"}


def test_corrupt_archive_preserves_complete_records_and_reports_error(spark, tmp_path):
    # Synthetic archives, deliberately corrupted for this test.
    files = {
        "cut": gzip.compress(b"".join(RECORDS))[: 2 << 20],
        "garbage": RECORDS[0] + b"<html>",
        "unsized": RECORDS[0] + b"WARC/1.0\r\nContent-Length: -1\r\n\r\n",
        "nothing": gzip.compress(b""),
    }
    report, output_dir = run_normalisation(spark, tmp_path, **files)
    outcomes = {name: (row.n_records, bool(row.error)) for name, row in report.items()}
    assert outcomes == {
        "cut": (2, True),
        "garbage": (1, True),
        "unsized": (1, True),
        "nothing": (0, False),
    }
    assert gzip.decompress(
        (output_dir / report["cut"].archive).read_bytes()
    ) == b"".join(RECORDS[:2])


@pytest.mark.parametrize("least_bytes", [0, 1])
def test_edge_case_pages_round_trip_as_response_and_revisit_records(
    spark, tmp_path, least_bytes
):
    page = "<p>café 😀\r\n\r\nWARC/1.1\r\n</p>"
    long_page = "<p>x</p>" * 400_000
    rows = [
        (1, "http://example.org/a b\r\nWARC-Type: revisit", page, 7),
        (None, None, page, 7),
        *[(7, "http://example.org/", page, None)] * 2,
        (2, "", None, None if least_bytes else 3),
        (3, "", "", None),
        (4, "http://example.org/long", long_page, None),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, refers_to long"
    )
    records_df = warc.build_page_records(
        with_clashing_columns(pages_df), least_bytes, datetime(2024, 5, 6, tzinfo=UTC)
    )
    warc_bytes = b"".join(row.record for row in records_df.collect())
    _, output_dir = run_normalisation(spark, tmp_path, pages=gzip.compress(warc_bytes))
    stored_df = warc.read_records(
        warc.read_index(spark, str(output_dir)), str(output_dir)
    )

    expected = []
    for page_id, _, html, refers_to in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if refers_to else "response"
        expected.append(
            (
                page_id,
                None if refers_to else payload,
                len(payload),
                digest,
                record_type,
                refers_to,
            )
        )
    assert to_multiset(warc.read_pages(stored_df).drop("url").collect()) == to_multiset(
        expected
    )

    headers = [row.headers for row in stored_df.select("headers").collect()]
    response_ids = {
        header["warc-record-id"]
        for header in headers
        if header["warc-type"] == "response"
    }
    assert {
        header["warc-refers-to"]
        for header in headers
        if header["warc-type"] == "revisit"
    } <= response_ids
    assert {header["warc-date"] for header in headers} == {"2024-05-06T00:00:00Z"}


def test_null_source_produces_empty_output(spark, tmp_path):
    sources_df = spark.createDataFrame([(None, "x")], "source string, archive string")
    assert warc.normalise_archives(sources_df, f"{tmp_path}/out").collect() == []
    assert (
        warc.read_records(
            warc.read_index(spark, f"{tmp_path}/out"), f"{tmp_path}/out"
        ).collect()
        == []
    )
