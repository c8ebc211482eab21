"""Write, read and verify compressed web archive (WARC) files."""

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from io import BufferedReader, BytesIO
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill import storage
from tallymill.llm.rows import quoted_col, iter_slices
from tallymill.llm.warc_records import (
    Record,
    format_digest,
    build_gzip_member,
    read_records,
)
from tallymill.plans.scratch import materialize
from tallymill.plans.settings import Setting
from tallymill.plans.skew import many_to_one_join

# Spark loads archives up to this size fully into memory. Larger ones are streamed within the task.
WHOLE_FILE_BYTES = Setting("spark.tallymill.wholeArchiveBytes", 64 << 20)

_RECORD_SCHEMA = """
    file string, offset bigint, record_id string, record_type string, page_key string, url string,
    date string, refers_to string, stated_digest string, payload binary, error string
"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    key: str = "page_id",
    url: str = "url",
    body: str = "html",
    revisit_bytes: int = 1000,
    date: datetime | None = None,
    level: int = 6,
) -> DataFrame:
    """Write one record per row to a new folder and return the ``records`` count per ``file``.

    Identical bodies of at least ``revisit_bytes`` are deduplicated: the page with the largest key
    becomes a response record and the others become revisits of it. Only digests are shuffled to
    find duplicates. Rows tied for the largest key are all responses, and null keys sort lowest. A
    null body is written as empty, a null URL as ``about:blank``, and spaces and control characters
    in URLs are percent-encoded. The key goes in the ``Page-Key`` header. Other columns are ignored.

    Each task writes one hidden temporary file and then renames it, so a retried task overwrites its
    own output. The counts are written last, to ``_manifest``, which marks the folder as complete.
    """
    spark = pages.sparkSession
    if storage.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    uri = storage.arrow_uri(spark, folder)
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[rows] for batch in batches for rows in iter_slices(batch["payload"])
        )
        members = (
            _serialise_page(row, timestamp, level)
            for batch in slices
            for row in batch.to_pylist()
        )
        if first := next(members, None):
            file_name = f"part-{TaskContext.get().partitionId():05}.warc.gz"
            record_count = _write_atomically(uri, file_name, chain([first], members))
            yield pa.record_batch({"file": [file_name], "records": [record_count]})

    rows = _with_originals(pages, key, url, body, revisit_bytes)
    manifest = rows.mapInArrow(write_partition, "file string, records bigint")
    path = f"{folder}/_manifest"
    storage.save(manifest, path, "parquet", "errorifexists")
    return spark.read.schema(manifest.schema).parquet(path)


def read_warc(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the ``*.warc.gz`` files at a path in parallel, returning one row per record.

    The columns are ``file``, ``offset``, ``record_id``, ``record_type``, ``page_key``, ``url``,
    ``date``, ``refers_to``, ``stated_digest``, ``payload`` (without HTTP headers) and ``error``.
    A record with invalid compression, framing or digests fails the job if ``strict``. Otherwise it
    produces a row with the error and a null payload. Empty files and folders produce no rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, content in zip(batch["file"].to_pylist(), batch["content"]):
                with (
                    BytesIO(content.as_py()) if content.is_valid else _open(uri)
                ) as stream:
                    rows = (
                        _record_to_row(uri, record, strict)
                        for record in read_records(stream)
                    )
                    yield from _to_record_batches(rows, schema)

    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    uri = col("_metadata.file_path").alias("file")
    is_small = col("length") <= WHOLE_FILE_BYTES.get(spark)
    small_files = files.where(is_small).select(uri, "content")
    large_files = files.where(~is_small).select(uri, lit(None).cast("binary"))
    return small_files.union(large_files).mapInArrow(read_partition, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Enrich each revisit with columns from the original record that contains its payload.

    ``columns`` maps each output name to a column of the original, which must have the same stated
    digest. Other records, and revisits with no matching original, get nulls. ``records`` is
    materialized first, so drop the payload unless it is needed. Skewed join keys (originals with
    very many revisits) are split.
    """
    materialized = materialize(records)
    is_revisit = col("record_type").eqNullSafe("revisit")
    keys = ["refers_to", "stated_digest"]
    originals = materialized.where(~is_revisit).groupBy(
        col("record_id").alias("refers_to"), keys[1]
    )
    originals = originals.agg(
        *(F.max(quoted_col(old)).alias(new) for new, old in columns.items())
    )
    base_df = materialized.drop(*columns)
    lookup = materialize(
        originals.join(base_df.where(is_revisit).select(*keys).distinct(), keys)
    )
    revisits = many_to_one_join(base_df.where(is_revisit), lookup, keys, "left")
    return base_df.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _with_originals(
    pages: DataFrame, key: str, url: str, body: str, min_bytes: int
) -> DataFrame:
    """Return each ``page`` with its ``payload``, ``digest`` and, for revisits, its ``original``."""
    payload = coalesce(quoted_col(body).cast("binary"), lit(b""))
    page = struct(
        quoted_col(key).alias("key"), make_valid_utf8(quoted_col(url)).alias("url")
    )
    rows = pages.select(page.alias("page"), payload.alias("payload"))
    rows = rows.withColumn("digest", unhex(sha2("payload", 256)))
    by_digest = rows.where(octet_length("payload") >= min_bytes).groupBy("digest")
    by_digest = by_digest.agg(
        F.max("page").alias("original"), count("*").alias("copies")
    )
    originals = materialize(by_digest.where(col("copies") > 1).drop("copies"))
    joined = many_to_one_join(rows, originals, "digest", "left")
    is_duplicate = ~col("page.key").eqNullSafe(col("original.key"))
    page_type = "struct<key: string, url: string>"
    return joined.select(
        "payload",
        "digest",
        col("page").cast(page_type),
        when(is_duplicate, col("original").cast(page_type)).alias("original"),
    )


def _serialise_page(row: dict, timestamp: str, level: int) -> bytes:
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, row["digest"], timestamp),
        "WARC-Date": timestamp,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": format_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-Key": page["key"] and quote(page["key"]),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, row["digest"], timestamp),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": timestamp,
        }
    block = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
        b"" if original else payload
    )
    return build_gzip_member(headers, block, level)


def _record_id(page: dict, digest: bytes, timestamp: str) -> str:
    """Build a deterministic record ID, so any task can compute the ID of a revisit's original."""
    name = f"{page['key']!r} {page['url']!r} {digest.hex()} {timestamp}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return _INVALID_URI_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _write_atomically(folder_uri: str, file_name: str, members: Iterable[bytes]) -> int:
    file_system, folder = _file_system(folder_uri)
    file_system.create_dir(folder)
    tmp_path = f"{folder}/.{uuid.uuid4()}.tmp"
    record_count = 0
    with file_system.open_output_stream(
        tmp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as out:
        for member in members:
            out.write(member)
            record_count += 1
    file_system.move(tmp_path, f"{folder}/{file_name}")
    return record_count


def _open(uri: str) -> BinaryIO:
    file_system, path = _file_system(uri)
    return BufferedReader(file_system.open_input_file(path), _BATCH_BYTES)


def _file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _record_to_row(uri: str, record: Record, strict: bool) -> dict:
    if strict and record.error:
        raise ValueError(f"{uri} at byte {record.offset}: {record.error}")
    get_header = record.headers.get
    return {
        "file": uri,
        "offset": record.offset,
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "page_key": get_header("page-key") and unquote(get_header("page-key")),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "refers_to": get_header("warc-refers-to"),
        "stated_digest": get_header("warc-payload-digest"),
        "payload": record.payload,
        "error": record.error,
    }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += len(row["payload"] or b"") + 1024
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
