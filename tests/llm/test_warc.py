"""Tests for reading and writing WARC files. All pages and corrupt records are synthetic."""

import gzip
import hashlib
import random
from io import BytesIO

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tallymill.llm import queries, queries_sql
from tallymill.llm.warc import WHOLE_FILE_BYTES, read_warc, write_warc
from tallymill.llm.warc_records import format_digest, build_gzip_member, read_records
from tests.helpers import assert_same_rows, make_df, run_sql, settings, write_parquet

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_gzip_member(block: bytes, **headers: str) -> bytes:
    warc_headers = {name.replace("_", "-"): value for name, value in headers.items()}
    return build_gzip_member({"WARC-Type": "resource", **warc_headers}, block, 6)


def make_corrupt_member(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(make_gzip_member(b"middle")).replace(old, new))


def test_sample_round_trip_matches_sql(spark, sample_dir):
    expected = run_sql(queries_sql.ARCHIVED_PAGES, sample_dir)
    assert_same_rows(queries.archive_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize("copies", [0, 60])
def test_large_duplicates_become_revisit_records_of_last_copy(
    spark, strained, tmp_path, copies
):
    bodies = [
        None,
        "",
        "é" * 500,
        "x" * 999,
        "x" * 1000,
        "\r\n\r\nWARC/1.1\r\n" * 99,
    ] * copies
    rows = [
        (key - 9, [None, "", "http://a/\r\nX: y"][key % 3], b)
        for key, b in enumerate(bodies)
    ]
    write_parquet(tmp_path / "pages.parquet", rows + rows[-3:] + rows[:6], PAGES_SCHEMA)
    expected = run_sql(queries_sql.ARCHIVED_PAGES, str(tmp_path))
    assert_same_rows(queries.archive_round_trip(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("whole_file_bytes", [1, 1 << 30])
def test_payloads_round_trip_with_whole_file_and_streamed_reads(
    spark, tmp_path, whole_file_bytes
):
    long_text = random.Random(0).randbytes(3_000_000).hex()
    rows = [
        (None, "http://a/b c", long_text),
        (1, None, "\x00😀"),
        (2, "http://é", " " * 10**7),
    ]
    extra_columns = ["payload", "digest", "page", "original"]
    pages_df = make_df(spark, rows, PAGES_SCHEMA).withColumns(
        dict.fromkeys(extra_columns, lit(0))
    )
    archive_dir = tmp_path / "an archive"
    assert (
        sum(row.records for row in write_warc(pages_df, str(archive_dir)).collect())
        == 3
    )
    with settings(spark, {WHOLE_FILE_BYTES.key: str(whole_file_bytes)}):
        records_df = read_warc(spark, str(archive_dir))
        actual_df = records_df.select("page_key", "url", col("payload").cast("string"))
        expected_urls = ["http://a/b%20c", "about:blank", "http://é"]
        assert_same_rows(
            actual_df, zip([None, "1", "2"], expected_urls, [row[2] for row in rows])
        )
    for path in archive_dir.glob("*.warc.gz"):
        assert gzip.decompress(path.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: response"
        )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(archive_dir))


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (make_corrupt_member(b"middle", b"muddle"), "block digest"),
        (
            make_gzip_member(b"middle", WARC_Payload_Digest=format_digest(b"other")),
            "payload digest",
        ),
        (make_corrupt_member(b"Length: 6", b"Length: 5"), "Content-Length"),
        (make_corrupt_member(b"Length: 6", b"Length: 60"), "Content-Length"),
        (make_corrupt_member(b"Content-Length", b"Size"), "no Content-Length"),
        (make_corrupt_member(b"WARC/1.1", b"HTTP/1.1"), "no WARC record"),
        (gzip.compress(b"WARC/1.1 and so on"), "no end"),
        (make_gzip_member(b"middle")[:-6] + bytes(6), "incorrect data check"),
        (b"\x1f\x8b\x08 stray bytes " * 5000, "decompressing"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_recovers_after_corrupt_record(damaged, error):
    first_member = make_gzip_member(b"first")
    records = list(
        read_records(BytesIO(first_member + damaged + make_gzip_member(b"last")))
    )
    assert [record.payload for record in records] == [b"first", None, b"last"]
    assert [record.offset for record in records] == [
        0,
        len(first_member),
        len(first_member + damaged),
    ]
    assert error in records[1].error


def test_parses_header_variants_from_other_writers():
    digest = hashlib.sha256(b"body").hexdigest()
    record = f"WARC/1.0\r\nwarc-type:\r\n\tresource\r\nWARC-Block-Digest: SHA-256:{digest}\r\n"
    record += "content-length:4\r\n\r\nbody\r\n\r\n"
    (parsed,) = read_records(BytesIO(gzip.compress(record.encode())))
    assert (parsed.headers["warc-type"], parsed.payload, parsed.error) == (
        "resource",
        b"body",
        None,
    )


def test_truncated_file_fails_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_gzip_member(b"whole") + make_gzip_member(b"cut")[:-20]
    )
    (tmp_path / "empty.warc.gz").touch()
    with pytest.raises(PythonException, match="ends inside a record"):
        read_warc(spark, str(tmp_path)).collect()
    permissive_df = read_warc(spark, str(tmp_path), strict=False).select(
        "payload", "error"
    )
    assert_same_rows(
        permissive_df, [(b"whole", None), (None, "the file ends inside a record")]
    )
