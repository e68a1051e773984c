"""Write WARC archives with payload deduplication, and recover valid records from possibly corrupt archives.

Each task streams its own files one record at a time, on any filesystem that Arrow supports.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rowtide import filesystem
from rowtide.llm.warc_format import (
    Gap,
    Record,
    digest_as_hex,
    encode_record,
    format_sha1_digest,
    recover_records,
)
from rowtide.operators.joins import join_sparse
from rowtide.scratch import materialize, write_new_table, resolve_work_dir

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES, _BATCH_ROWS = 8 * 1024**2, 10_000

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "reason": pa.string(),
        "content_start": pa.int64(),
        "content_end": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "fields": pa.map_(pa.string(), pa.string()),
    }
)


class ArchiveContents(NamedTuple):
    """The result of reading archives. Each row has a file ``path`` and a byte range ``[start, end)``.

    ``records`` contains the valid records. A revisit record has no ``payload``, only the declared payload size and
    digest of the record it ``refers_to``. ``gaps`` is the quarantine log: each skipped byte range and its ``reason``.
    For a gap inside a gzip member, ``[content_start, content_end)`` is its range in the decompressed content.
    """

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1024**3,
    compress: bool = True,
) -> DataFrame:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as
    a response record and the rest as revisit records. Rows sharing that id are all responses, and null ids rank
    lowest. Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and characters not allowed in
    a URI are percent-encoded.

    The manifest lists each file's ``path`` and ``records`` count. It is saved to ``output_dir/manifest``, which must
    not already exist. Read only the files it lists, since failed tasks may leave orphan files.
    """
    qualified_dir = filesystem.qualify_path(pages.sparkSession, output_dir)
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "binary(url) AS url",
        "binary(ifnull(html, '')) AS payload",
    )
    # Deduplicate on SHA-256, since SHA-1 is vulnerable to collision attacks.
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    canonical_pages = materialize(
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    pages_to_write = join_sparse(
        payloads, canonical_pages, "content", "left"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "unhex(sha1(payload)) AS digest",
        "nullif(original, page_id) AS refers_to",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _encode_page(page.as_py(), warc_date, compress)
            for batch in batches
            for page in batch.to_struct_array()
        )
        for first_record in records:
            path = f"{qualified_dir}/{uuid.uuid4().hex}.warc{'.gz' * compress}"
            yield pa.record_batch(
                {
                    "path": [path],
                    "records": [
                        _write_archive_file(
                            path, chain([first_record], records), file_bytes
                        )
                    ],
                }
            )

    return write_new_table(
        pages_to_write.mapInArrow(write_partition, "path string, records bigint"),
        f"{output_dir}/manifest",
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` of each file matching a glob pattern, for archives without a manifest."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def read_archives(
    archives: DataFrame,
    output_dir: str | None = None,
    max_record_bytes: int = 256 * 1024**2,
) -> ArchiveContents:
    """Read the plain or gzipped file at each ``path`` in ``archives`` into a new table at ``output_dir``.

    Corrupt data and records larger than ``max_record_bytes`` are reported as gaps and never fail the job.
    Empty files produce no rows, null paths are ignored, and duplicate paths are read once.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, fs_path = _resolve_path(path)
            with fs.open_input_file(fs_path) as file:
                for entry in recover_records(file, max_record_bytes):
                    entries.append(
                        {
                            "path": path,
                            **(
                                entry._asdict()
                                if isinstance(entry, Gap)
                                else _record_to_row(entry)
                            ),
                        }
                    )
                    buffered_bytes += len(entries[-1].get("payload") or b"")
                    if buffered_bytes >= _BATCH_BYTES or len(entries) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
                        entries, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)

    paths = archives.select("path").where("path IS NOT NULL").distinct()
    entries = paths.repartitionByRange(max(paths.count(), 1), "path").mapInArrow(
        read_partition, from_arrow_schema(_ENTRY_SCHEMA)
    )
    saved_entries = write_new_table(
        entries, resolve_work_dir(archives.sparkSession, output_dir)
    )
    gaps = saved_entries.where("reason IS NOT NULL").select("path", *Gap._fields)
    return ArchiveContents(
        saved_entries.where("reason IS NULL").drop(
            "reason", "content_start", "content_end"
        ),
        gaps,
    )


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to an Arrow filesystem and path.

    Spark paths are unescaped, but Arrow parses any path with a scheme as a URI and uses ``s3`` instead of ``s3a``.
    """
    return FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(re.sub("^s3a:", "s3:", path), safe="/:@")
    )


def _write_archive_file(path: str, records: Iterable[bytes], file_bytes: int) -> int:
    """Write records until the file reaches ``file_bytes`` and return the record count.

    The file is written under a temporary name and renamed once complete.
    """
    fs, fs_path = _resolve_path(path)
    fs.create_dir(fs_path.rpartition("/")[0])
    record_count = 0
    with fs.open_output_stream(f"{fs_path}.open", buffer_size=1024**2) as file:
        for record in records:
            file.write(record)
            record_count += 1
            if file.tell() >= file_bytes:
                break
    fs.move(f"{fs_path}.open", fs_path)
    return record_count


def _encode_page(page: dict, warc_date: str, compress: bool) -> bytes:
    digest = format_sha1_digest(page["digest"])
    is_revisit = page["refers_to"] is not None

    def make_record_id(page_id: int | None) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{warc_date} {page_id} {digest}').urn}>"
        )

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS),
        "WARC-Payload-Digest": digest,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["refers_to"]) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Payload-Length": len(page["payload"]),
    }
    block = _HTTP_HEADER.format(len(page["payload"])).encode() + (
        b"" if is_revisit else page["payload"]
    )
    return encode_record(fields, block, compress)


def _record_to_row(record: Record) -> dict:
    def parse_int64_field(name: str) -> int | None:
        value = record.fields.get(name, "")
        return (
            int(value)
            if re.fullmatch("-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
            else None
        )

    payload = None if record.fields["warc-type"] == "revisit" else record.payload()
    return {
        "start": record.start,
        "end": record.end,
        "record_type": record.fields["warc-type"],
        "page_id": parse_int64_field("page-id"),
        "url": record.fields.get("warc-target-uri"),
        "refers_to": parse_int64_field("refers-to-page-id"),
        "payload_bytes": (
            parse_int64_field("payload-length") if payload is None else len(payload)
        ),
        "payload_digest": digest_as_hex(record.fields.get("warc-payload-digest", "")),
        "payload": payload,
        "fields": list(record.fields.items()),
    }
