"""Serialise WARC 1.1 records as gzip members and read them sequentially from a stream."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"

_READ_BYTES = 1 << 14
_INFLATE_BYTES = 1 << 20

# Headers larger than this are treated as corrupt.
_MAX_HEADER_BYTES = 16 << 20


class Record(NamedTuple):
    """A WARC record with lower-case header names. ``error`` gives the reason if it is invalid."""

    offset: int
    headers: Mapping[str, str]
    payload: bytes | None
    error: str | None = None


def format_digest(data: bytes) -> str:
    """Return a digest in the conventional WARC format: base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_gzip_member(
    headers: Mapping[str, str | None], block: bytes, level: int
) -> bytes:
    """Gzip one record, adding its length and block digest and omitting null headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    record = _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])
    return zlib.compress(record, level, _GZIP_WINDOW)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read an archive sequentially, keeping one record in memory at a time.

    A corrupt member yields a record with an error, and reading resumes at the next member.
    """
    reader = _GzipMemberReader(stream)
    while reader.has_more():
        offset, headers = reader.offset, {}
        try:
            chunks = reader.inflate()
            headers, remainder = _read_headers(chunks)
            block = _read_block(headers, remainder, chunks)
        except (ValueError, zlib.error) as exc:
            yield Record(offset, headers, None, str(exc))
            reader.skip_to_record_after(offset)
        else:
            yield _verify_record(offset, headers, block)


class _GzipMemberReader:
    """A cursor over concatenated gzip members."""

    def __init__(self, stream: BinaryIO):
        self._stream, self._unread = stream, b""

    @property
    def offset(self) -> int:
        return self._stream.tell() - len(self._unread)

    def has_more(self) -> bool:
        self._unread = self._unread or self._stream.read(_READ_BYTES)
        return bool(self._unread)

    def inflate(self) -> Iterator[bytes]:
        """Decompress the next member in chunks of bounded size. zlib checks its CRC at the end."""
        inflater = zlib.decompressobj(_GZIP_WINDOW)
        while not inflater.eof:
            if not self.has_more():
                raise ValueError("the file ends inside a record")
            chunk = inflater.decompress(self._unread, _INFLATE_BYTES)
            self._unread = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            yield chunk

    def skip_to_record_after(self, offset: int) -> None:
        """Seek to the next gzip member whose content starts with ``WARC/``, or to EOF."""
        while True:
            offset += 1
            self._stream.seek(offset)
            self._unread = window = self._stream.read(_READ_BYTES)
            if not window or _starts_record(window):
                return
            magic_pos = window.find(_GZIP_MAGIC, 1)
            offset += (
                magic_pos - 1
                if magic_pos > 0
                else max(len(window) - len(_GZIP_MAGIC), 0)
            )


def _starts_record(compressed: bytes) -> bool:
    try:
        return zlib.decompressobj(_GZIP_WINDOW).decompress(compressed, 5) == b"WARC/"
    except zlib.error:
        return False


def _read_headers(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Return a record's parsed headers and any remaining decompressed bytes."""
    buffer = b""
    while _BLANK_LINE not in buffer:
        chunk = next(chunks, None)
        if chunk is None or len(buffer) > _MAX_HEADER_BYTES:
            raise ValueError("the headers have no end")
        buffer += chunk
    raw_headers, _, remainder = buffer.partition(_BLANK_LINE)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("the member holds no WARC record")
    fields = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip(" \t") for name, _, value in fields
    }, remainder


def _read_block(
    headers: Mapping[str, str], remainder: bytes, chunks: Iterator[bytes]
) -> bytes:
    """Exactly Content-Length bytes, whatever they hold. Only a blank line may follow them."""
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("the record has no Content-Length")
    length = int(headers["content-length"])
    buffer = bytearray(remainder)
    for chunk in chunks:
        buffer += chunk
        if len(buffer) > length + len(_BLANK_LINE):
            break
    if buffer[length:] != _BLANK_LINE:
        raise ValueError("the member does not end where Content-Length says")
    return bytes(memoryview(buffer)[:length])


def _verify_record(offset: int, headers: Mapping[str, str], block: bytes) -> Record:
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    # Revisit and truncated records lack the full payload, so its digest cannot be verified.
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    if not _digest_matches(headers.get("warc-block-digest"), block):
        return Record(offset, headers, None, "the block digest does not match")
    if has_full_payload and not _digest_matches(
        headers.get("warc-payload-digest"), payload
    ):
        return Record(offset, headers, None, "the payload digest does not match")
    return Record(offset, headers, payload)


def _digest_matches(digest_header: str | None, data: bytes) -> bool:
    """Check whether a base32 or hex digest matches the data. A missing digest passes."""
    if digest_header is None:
        return True
    algorithm, _, expected = digest_header.lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return expected.rstrip("=") in (digest.hex(), base32_digest.rstrip("="))
