"""Test WARC round trips and recovery of intact records from corrupt archives. All corruption is synthetic."""

import gzip
import random
import tracemalloc
from datetime import UTC, datetime
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from rowtide.llm.warc import list_archives, read_archives, write_archives
from rowtide.llm.warc_format import Gap, Record, encode_record, recover_records
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, prose
from tests.support import to_multiset, to_dicts, to_mapping

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
BLOCKS = [prose(seed, 30).encode() for seed in range(6)]


def encode_blocks(blocks, compress):
    return [
        encode_record({"WARC-Type": "resource"}, block, compress) for block in blocks
    ]


def read(data, limit=10**8):
    """Return an archive's record blocks and gaps, asserting that their byte ranges cover it without overlap."""
    entries = list(recover_records(pa.BufferReader(data), limit))
    spans = sorted({(entry.start, entry.end) for entry in entries})
    assert [start for start, _ in spans] + [len(data)] == [0] + [
        end for _, end in spans
    ]
    return [entry.block for entry in entries if isinstance(entry, Record)], [
        gap for gap in entries if isinstance(gap, Gap)
    ]


@pytest.mark.parametrize("compress", [True, False])
def test_record_nested_in_payload_is_not_parsed_separately(compress):
    blocks = [
        b"",
        *encode_blocks(BLOCKS[:1], False),
        *encode_blocks(BLOCKS[:1], True),
        random.Random(1).randbytes(5_000_000),
    ]
    assert read(b"".join(encode_blocks(blocks, compress))) == (blocks, [])


@pytest.mark.parametrize(
    ("compress", "damage", "reason"),
    [
        (True, lambda record: record[:-6] + b"\xff\xff" + record[-4:], "bad_gzip"),
        (True, lambda record: gzip.compress(b"no record here"), "no_record"),
        (True, lambda record: gzip.compress(b""), "empty_member"),
        (True, lambda record: gzip.compress(bytes(10**6)), "too_large"),
        (False, lambda record: b"\0" * 40_000, "no_record"),
        (False, lambda record: record[:30], "bad_header"),
        (
            False,
            lambda record: record.replace(b"Content-Length: ", b"Content-Length: -"),
            "bad_header",
        ),
        (
            False,
            lambda record: record.replace(b"Content-Length: ", b"Content-Length: 999"),
            "truncated",
        ),
        (False, lambda record: record[:-20], "bad_length"),
        (False, lambda record: record[:-9] + b"#" + record[-8:], "bad_digest"),
    ],
)
def test_validation_failure_skips_one_record_and_reports_gap(compress, damage, reason):
    first, second, *rest = encode_blocks(BLOCKS, compress)
    blocks, gaps = read(b"".join([first, damage(second), *rest]), limit=100_000)
    assert blocks == BLOCKS[:1] + BLOCKS[2:]
    assert gaps == [Gap(len(first), len(first) + len(damage(second)), reason)]


@settings(deadline=None, max_examples=300)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 400), st.binary(max_size=40))
def test_recovers_all_records_outside_spliced_range(
    compress, relative_offset, removed_count, inserted_bytes
):
    records = encode_blocks(BLOCKS, compress)
    data = b"".join(records)
    ends = list(accumulate(map(len, records)))
    offset = int(relative_offset * len(data))
    intact_blocks = [
        block
        for block, start, end in zip(BLOCKS, [0, *ends], ends)
        if end <= offset or start >= offset + removed_count
    ]
    blocks, _ = read(data[:offset] + inserted_bytes + data[offset + removed_count :])
    assert set(intact_blocks) <= set(blocks) <= set(BLOCKS)


@pytest.mark.parametrize("junk", range(16_375, 16_390))
def test_finds_version_line_across_read_buffer_boundary(junk):
    assert read(b"x" * junk + encode_blocks(BLOCKS, False)[0]) == (
        BLOCKS[:1],
        [Gap(0, junk, "no_record")],
    )


def test_recovers_records_from_gzip_member_corrupted_before_compression():
    first, second, third = encode_blocks(BLOCKS[:3], False)
    member = gzip.compress(first + second[:-20] + third)
    gap = Gap(0, len(member), "bad_length", len(first), len(first + second) - 20)
    assert read(member) == ([BLOCKS[0], BLOCKS[2]], [gap])


@pytest.mark.parametrize("cut", [0, 4])
def test_gzip_member_reports_same_gaps_as_uncompressed_content(cut):
    records = encode_blocks(BLOCKS, False)
    content = b"".join(
        [
            b"junk",
            records[0],
            records[1][:-20],
            records[2],
            records[3][:30],
            *records[4:],
            b"junk",
        ]
    )
    member = gzip.compress(content)
    (expected_blocks, expected_gaps), (recovered, gaps) = read(content), read(
        member[: len(member) - cut]
    )
    assert recovered == expected_blocks and len(expected_gaps) == 4
    assert [
        Gap(gap.content_start, gap.content_end, gap.reason) for gap in gaps[bool(cut) :]
    ] == expected_gaps


@pytest.mark.parametrize("junk", [b"", b"junk", b"\x1f\x8b\x08\xff"])
@pytest.mark.parametrize(
    "damage", [lambda member: member[:-50], lambda member: member[:-8] + bytes(8)]
)
def test_recovers_verified_records_from_consecutive_corrupt_gzip_members(junk, damage):
    tail = prose("tail", 100).encode()
    members = [
        damage(gzip.compress(b"".join(encode_blocks(blocks, False)) + tail))
        for blocks in (BLOCKS[:3], BLOCKS[3:])
    ]
    recovered, gaps = read(junk + b"".join(members))
    assert recovered == BLOCKS and {gap.start for gap in gaps} == {
        0,
        len(junk),
        len(junk + members[0]),
    }


def test_streams_large_single_member_archive_with_bounded_memory():
    (record,) = encode_blocks([bytes(90_000)], False)
    member = gzip.compress(record * 500 + record[:-20] + record * 1000, compresslevel=1)
    tracemalloc.start()
    try:
        entry_types = [
            type(entry) for entry in recover_records(pa.BufferReader(member), 100_000)
        ]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        entry_types == [Record] * 500 + [Gap] + [Record] * 1000
        and peak < 1500 * len(record) / 4
    )


@pytest.mark.parametrize("level", [0, 6])
def test_truncated_gzip_member_yields_each_complete_record_once(level):
    blocks = [prose(seed, 300).encode() for seed in range(20)]
    member = gzip.compress(b"".join(encode_blocks(blocks, False)), level)
    recovered, gaps = read(member[:-500] + encode_blocks(BLOCKS, True)[0])
    assert recovered == blocks[:-1] + BLOCKS[:1] and gaps[0].start == 0


def test_drops_records_without_digest_from_corrupt_gzip_member():
    records_without_digest = b"".join(encode_blocks(BLOCKS, False)).replace(
        b"WARC-Block-Digest", b"Remark"
    )
    member = gzip.compress(records_without_digest)
    assert read(member) == (BLOCKS, []) and read(member[:-50]) == (
        [],
        [Gap(0, len(member) - 50, "truncated")],
    )


def test_pages_round_trip_when_every_task_is_retried(spark, tmp_path, as_if_large):
    def fail_first_attempt_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is lost")

    html_bodies = [*["é" * 500] * 3, *["x" * 999] * 2, *EDGE_CASE_TEXTS]
    rows = [
        {"page_id": n, "url": "http://a.test/é \r\nWARC-Type: x", "html": html}
        for n, html in enumerate(html_bodies)
    ]
    pages = create_df(spark, [*rows, {"html": html_bodies[0]}], "pages")
    flaky_pages = pages.mapInArrow(fail_first_attempt_after_last_batch, pages.schema)
    files = write_archives(
        flaky_pages, f"{tmp_path}/100% of a crawl", NOON, file_bytes=2000
    )
    records, gaps = read_archives(files)

    assert gaps.isEmpty() and len(to_dicts(files)) > 2
    assert to_mapping(
        records.filter("record_type = 'revisit'"), "page_id", "refers_to"
    ) == {0: 2, 1: 2, None: 2}
    responses = to_mapping(
        records.filter("record_type = 'response'"), "page_id", "payload"
    )
    assert responses == {
        page_id: (html or "").encode()
        for page_id, html in enumerate(html_bodies)
        if page_id >= 2
    }
    assert set(to_multiset(records, "url")) == {
        ("http://a.test/%C3%A9%20%0D%0AWARC-Type:%20x",),
        ("about:blank",),
    }
    fields = {
        page_id: dict(pairs)
        for page_id, pairs in to_mapping(records, "page_id", "fields").items()
    }
    assert (
        fields[0]["warc-refers-to"]
        == fields[2]["warc-record-id"]
        != fields[0]["warc-record-id"]
    )
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1")
        for file in tmp_path.glob("*/*.warc.gz")
    )


def test_gaps_in_external_archives_are_stored_with_file_paths(spark, tmp_path):
    first, second = encode_blocks(BLOCKS[:2], True)
    for name, data in {
        "damaged": first + b"junk" + second + second[:50],
        "empty": b"",
    }.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(data)
    files = list_archives(spark, f"{tmp_path}/*.warc.gz")
    records, gaps = read_archives(files.union(files), f"{tmp_path}/salvaged")
    assert to_mapping(records, "start", "payload") == {
        0: BLOCKS[0],
        len(first) + 4: BLOCKS[1],
    }
    assert {
        (Path(path).name, end - start, *rest)
        for path, start, end, *rest in to_multiset(gaps)
    } == {
        ("damaged.warc.gz", 4, "no_record", None, None),
        ("damaged.warc.gz", 50, "truncated", None, None),
    }
