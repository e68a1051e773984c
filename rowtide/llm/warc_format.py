"""Encode WARC records (ISO 28500) and recover all valid records from a possibly corrupt file."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW_BITS = 31
_VERSION_LINE_PATTERN = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE_PATTERN.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/0.18\r\n")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_MAX_HEADER_BYTES = 1024**2
_READ_AHEAD_BYTES = 4 * 1024**2
_CHUNK_BYTES = 16 * 1024


class Record(NamedTuple):
    """A valid record and its byte range in the file (or that of its gzip member). Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block with any HTTP header removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block

    def digest_algorithm(self) -> str | None:
        """Return the block digest algorithm, or None if it is missing or unsupported."""
        algorithm = self.fields.get("warc-block-digest", "").partition(":")[0].lower()
        return algorithm if algorithm in _DIGEST_ALGORITHMS else None


class Gap(NamedTuple):
    """A byte range with no readable record, and the first validation failure in that range.

    A gap inside a gzip member has the member's byte range, plus its own offsets in the decompressed content.
    """

    start: int
    end: int
    reason: str
    content_start: int | None = None
    content_end: int | None = None


class _InvalidRecordError(Exception):
    """Raised when the data at an offset is not a valid record."""


class _BufferedRangeReader:
    """A random-access reader with a read-ahead buffer that makes small sequential reads cheap."""

    def __init__(self, file: "pa.NativeFile | _Member"):
        self.size = file.size()
        self._file = file
        self._start = 0
        self._buffer = b""

    def read(self, start: int, length: int) -> bytes:
        """Read ``length`` bytes from ``start``, returning fewer only at end of file."""
        end = min(start + length, self.size)
        if start >= end:
            return b""
        if start < self._start or end > self._start + len(self._buffer):
            self._start = start
            self._buffer = self._file.read_at(
                min(max(length, _READ_AHEAD_BYTES), self.size - start), start
            )
        return self._buffer[start - self._start : end - self._start]


class _GzipMember:
    """A reader that decompresses as much as possible of the gzip member at ``start``, up to offset ``stop``.

    Sets ``end`` to the member's end offset on success, or ``failure`` to the reason otherwise. Content larger than
    ``limit`` bytes must begin with a WARC version line. The member is decompressed once for validation and again
    as it is read. Reads can seek backward by at most ``limit`` bytes.
    """

    def __init__(self, reader: _BufferedRangeReader, start: int, stop: int, limit: int):
        self.end = self.failure = None
        self._limit = limit
        self._size = 0
        self._start = 0
        self._held = bytearray()
        for chunk in self._inflate(reader, start, stop):
            if self._size <= limit:
                self._held += chunk
            self._size += len(chunk)
            if self._size > limit and not _VERSION_LINE_PATTERN.match(self._held):
                self.failure = "too_large"
                break
        if self._size > limit:
            self._held.clear()
        self._pieces = self._inflate(reader, start, stop)

    def size(self) -> int:
        """Return the decompressed size in bytes."""
        return self._size

    def read_at(self, length: int, start: int) -> bytes:
        """Read ``length`` decompressed bytes from ``start``. The range must be within bounds."""
        while self._start + len(self._held) < start + length:
            bytes_to_evict = min(
                max(start - self._limit - self._start, 0), len(self._held)
            )
            del self._held[:bytes_to_evict]
            self._start += bytes_to_evict
            self._held += next(self._pieces)
        return bytes(self._held[start - self._start : start - self._start + length])

    def _inflate(
        self, reader: _BufferedRangeReader, offset: int, stop: int
    ) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(_GZIP_WINDOW_BITS)
        while not decompressor.eof:
            if not (
                compressed := reader.read(offset, min(_CHUNK_BYTES, stop - offset))
            ):
                self.failure = "truncated"
                return
            offset += len(compressed)
            checkpoint = decompressor.copy()
            try:
                yield decompressor.decompress(compressed)
            except zlib.error:
                self.failure = "bad_gzip"
                # A failed call returns no output, so retry byte by byte to recover the data before the corruption.
                with suppress(zlib.error):
                    for i in range(len(compressed)):
                        yield checkpoint.decompress(compressed[i : i + 1])
                return
        self.end = offset - len(decompressor.unused_data)


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC digest field value."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def digest_as_hex(digest_field: str) -> str | None:
    """Convert a base16 or base32 digest field to lowercase hex, or return None if it is invalid or unsupported."""
    algorithm, _, value = digest_field.lower().rstrip("=").partition(":")
    digest_size = (
        hashlib.new(algorithm).digest_size if algorithm in _DIGEST_ALGORITHMS else 0
    )
    if digest_size and re.fullmatch(f"[0-9a-f]{{{2 * digest_size}}}", value):
        return value
    if digest_size and re.fullmatch(f"[a-z2-7]{{{(8 * digest_size + 4) // 5}}}", value):
        return base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex()
    return None


def encode_record(
    fields: Mapping[str, object], block: bytes, compress: bool = True
) -> bytes:
    """Encode a record with the non-null ``fields`` plus the block's length and digest, as a gzip member by default."""
    integrity_fields = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, **integrity_fields}.items()
        if value is not None
    ]
    record = b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )
    return zlib.compress(record, wbits=_GZIP_WINDOW_BITS) if compress else record


def recover_records(
    file: pa.NativeFile, max_record_bytes: int
) -> Iterator[Record | Gap]:
    """Yield the valid records and gaps of a plain or gzipped archive. Together they cover the whole file.

    A valid record has a version line, a well-formed header, its declared length, a trailing blank line and a
    matching block digest; a gzip member must also pass its checksum. After a validation failure, reading resumes at
    the next member or version line that passes all checks. Records larger than ``max_record_bytes`` become gaps.

    A member may contain any number of records, e.g. when the whole archive was compressed at once. Records in a
    corrupt member are still recovered if their block digests match, and take the byte range of the gap that starts
    at that member.
    """
    reader = _BufferedRangeReader(file)
    offset = 0
    gap = None
    while offset < reader.size:
        try:
            entries, end = _read_at(reader, offset, max_record_bytes)
        except _InvalidRecordError as error:
            gap = gap or Gap(offset, reader.size, str(error))
            offset = _find_next_start(reader, offset + 1)
            continue
        if gap:
            yield from _recover_from_gap(
                reader, gap._replace(end=offset), max_record_bytes
            )
        yield from entries
        offset, gap = end, None
    if gap:
        yield from _recover_from_gap(reader, gap, max_record_bytes)


def _recover_from_gap(
    reader: _BufferedRangeReader, gap: Gap, limit: int
) -> Iterator[Record | Gap]:
    """Split the gap at each corrupt member with recoverable records, and yield each segment and its entries."""
    segment, pending_entries = gap, ()
    for start, reason, entries in _find_corrupt_members(reader, gap, limit):
        if start > segment.start:
            yield segment._replace(end=start)
            yield from _with_byte_range(pending_entries, segment.start, start)
            segment = Gap(start, gap.end, reason)
        pending_entries = entries
    yield segment
    yield from _with_byte_range(pending_entries, segment.start, segment.end)


def _find_corrupt_members(
    reader: _BufferedRangeReader, gap: Gap, limit: int
) -> Iterator[tuple[int, str, Iterable[Record | Gap]]]:
    """Yield the offset, failure reason and entries of each corrupt member in the gap with a recoverable record."""
    offset = gap.start
    while offset < gap.end:
        if reader.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
            member = _GzipMember(reader, offset, gap.end, limit)
            if member.failure in ("truncated", "bad_gzip"):
                with suppress(_InvalidRecordError):
                    yield offset, member.failure, _require_record(
                        _read_member_entries(member, limit)
                    )
        offset = _find_next_start(reader, offset + 1)


def _with_byte_range(
    entries: Iterable[Record | Gap], start: int, end: int
) -> Iterator[Record | Gap]:
    return (entry._replace(start=start, end=end) for entry in entries)


def _find_next_start(reader: _BufferedRangeReader, offset: int) -> int:
    """Return the next candidate member or record start at or after ``offset``, or the file size if there is none."""
    for start in range(offset, reader.size, _CHUNK_BYTES):
        if match := _RECORD_START_PATTERN.search(
            reader.read(start, _CHUNK_BYTES + _MAX_START_MARKER_BYTES)
        ):
            return start + match.start()
    return reader.size


def _read_at(
    reader: _BufferedRangeReader, start: int, limit: int
) -> tuple[Iterable[Record | Gap], int]:
    """Read the record or gzip member at ``start`` and return its entries and end offset."""
    if reader.read(start, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        record = _read_record(reader, start, limit)
        return [record], record.end

    member = _GzipMember(reader, start, reader.size, limit)
    if member.failure:
        raise _InvalidRecordError(member.failure)
    return (
        _with_byte_range(
            _require_record(_read_member_entries(member, limit)), start, member.end
        ),
        member.end,
    )


def _require_record(entries: Iterator[Record | Gap]) -> Iterable[Record | Gap]:
    """Return a member's entries, raising if none is a record.

    Gaps are never consecutive, so checking the first two entries is enough.
    """
    first_entries = list(islice(entries, 2))
    if not any(isinstance(entry, Record) for entry in first_entries):
        raise _InvalidRecordError(
            first_entries[0].reason if first_entries else "empty_member"
        )
    return chain(first_entries, entries)


def _read_member_entries(member: _GzipMember, limit: int) -> Iterator[Record | Gap]:
    """Yield a member's valid records and the gaps between them. Records in a corrupt member must have a digest."""
    reader = _BufferedRangeReader(member)
    offset = 0
    gap = None
    while offset < reader.size:
        try:
            entry = _read_record(reader, offset, limit)
            if member.failure and not entry.digest_algorithm():
                entry = Gap(offset, entry.end, "no_digest")
            elif member.failure == "bad_gzip" and entry.end - offset == reader.size:
                # The record spans the whole member, so the corruption may be in its header, which has no digest.
                entry = Gap(offset, entry.end, member.failure)
        except _InvalidRecordError as error:
            entry = Gap(offset, _find_next_start(reader, offset + 1), str(error))
        if isinstance(entry, Gap):
            gap = (gap or entry._replace(content_start=offset))._replace(
                content_end=entry.end
            )
        else:
            yield from [gap, entry] if gap else [entry]
            gap = None
        offset = entry.end
    if gap:
        yield gap


def _read_record(reader: _BufferedRangeReader, start: int, limit: int) -> Record:
    fields, block_start = _read_header(reader, start)
    if "warc-type" not in fields or not re.fullmatch(
        "[0-9]{1,18}", fields.get("content-length", "")
    ):
        raise _InvalidRecordError("bad_header")
    length = int(fields["content-length"])
    end = block_start + length + len(_BLANK_LINE)
    if end > reader.size:
        raise _InvalidRecordError("truncated")
    if end - start > limit:
        raise _InvalidRecordError("too_large")
    block = reader.read(block_start, length)
    if reader.read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _InvalidRecordError("bad_length")
    record = Record(start, end, fields, block)
    algorithm = record.digest_algorithm()
    if algorithm and hashlib.new(algorithm, block).hexdigest() != digest_as_hex(
        fields["warc-block-digest"]
    ):
        raise _InvalidRecordError("bad_digest")
    return record


def _read_header(
    reader: _BufferedRangeReader, start: int
) -> tuple[dict[str, str], int]:
    """Parse the record header at ``start`` and return its fields and the content block's offset."""
    buffer = reader.read(start, _CHUNK_BYTES)
    if not (version_match := _VERSION_LINE_PATTERN.match(buffer)):
        raise _InvalidRecordError("no_record")
    if _BLANK_LINE not in buffer:
        buffer = reader.read(start, _MAX_HEADER_BYTES)
    header_size = buffer.find(_BLANK_LINE)
    # A second version line means this header was truncated and runs into the next record.
    if header_size < 0 or _VERSION_LINE_PATTERN.search(
        buffer, version_match.end(), header_size
    ):
        raise _InvalidRecordError("bad_header")
    unfolded = re.sub(
        "\r\n[ \t]+",
        " ",
        buffer[version_match.end() : header_size].decode(errors="replace"),
    )
    lines = [line.partition(":") for line in unfolded.split("\r\n")]
    if not all(colon for _, colon, _ in lines):
        raise _InvalidRecordError("bad_header")
    return {
        name.lower(): value.strip() for name, _, value in lines
    }, start + header_size + len(_BLANK_LINE)
