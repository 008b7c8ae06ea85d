"""WARC archives round-trip exactly, regardless of the reader's split boundaries."""

import gzip
import io
import random

import pytest

from riskloom.llm.queries import TABLE_SCHEMAS
from riskloom.llm.warc import parse_page_id, read_warc, write_warc
from riskloom.llm.warc_format import DAMAGED, Archive, encode_record
from riskloom.sources.tables import create_local_df
from tests.llm.corpus import generate_words, with_conflicting_columns
from tests.support import records


def build_warc_archive(blocks: list[bytes], level: int) -> bytes:
    return b"".join(
        encode_record({"WARC-Type": "resource"}, block, level) for block in blocks
    )


def read_blocks_by_byte_range(content: bytes, split_bytes: int) -> list[bytes]:
    archive = Archive(io.BytesIO(content), len(content), "test")
    splits = (
        archive.records_starting_in(start, start + split_bytes)
        for start in range(0, len(content), split_bytes)
    )
    return [record.block for split in splits for record in split]


@pytest.mark.parametrize("split_bytes", [1, 2, 7, 100, 10**6])
def test_each_record_is_read_once_for_any_split_size(split_bytes):
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 40,
        b"\r\n\r\n",
        gzip.compress(b"no record"),
        build_warc_archive([b"nested"], 6),
        b"last",
    ]
    assert (
        read_blocks_by_byte_range(build_warc_archive(blocks, level=0), split_bytes)
        == blocks
    )


def test_archive_nested_in_payload_is_not_parsed_as_records():
    rng = random.Random(0)
    blocks = [
        b"first",
        build_warc_archive([rng.randbytes(3000) for _ in range(80)], 6),
        rng.randbytes(200_000),
        b"last",
    ]
    assert (
        read_blocks_by_byte_range(build_warc_archive(blocks, level=0), 20_000) == blocks
    )


@pytest.mark.parametrize("damaged_at", [0, 30_100, 150_000, -1])
def test_corruption_at_any_offset_raises(damaged_at):
    # Deliberately corrupt one byte of a synthetic archive.
    content = bytearray(
        build_warc_archive(
            [random.Random(seed).randbytes(2000) for seed in range(100)], 6
        )
    )
    content[damaged_at] ^= 0xFF
    with pytest.raises(ValueError, match="no intact"):
        read_blocks_by_byte_range(bytes(content), 10_000)


@pytest.mark.parametrize("split_bytes", [1500, 10_000, 10**6])
@pytest.mark.parametrize("damaged", [[0], [14], [99], [3, 4, 70]])
def test_report_damage_mode_recovers_all_intact_records(damaged, split_bytes):
    # Deliberately truncate some gzip members of a synthetic archive.
    blocks = [random.Random(seed).randbytes(2000) for seed in range(100)]
    members = [build_warc_archive([block], 6) for block in blocks]
    content = b"".join(
        member[:900] if i in damaged else member for i, member in enumerate(members)
    )
    archive = Archive(io.BytesIO(content), len(content), "test")
    starts = range(0, len(content), split_bytes)
    parsed = [
        record
        for start in starts
        for record in archive.records_starting_in(start, start + split_bytes, True)
    ]

    intact = [
        record.block for record in parsed if record.headers["warc-type"] != DAMAGED
    ]
    assert intact == [block for i, block in enumerate(blocks) if i not in damaged]
    assert [0, *(record.end for record in parsed)] == [
        *(record.offset for record in parsed),
        len(content),
    ]


def test_truncated_file_returns_intact_records_and_one_damaged_row(spark, tmp_path):
    # Deliberately truncate the last record of a synthetic archive.
    intact_bytes = build_warc_archive([b"one", b"two"], 6)
    (tmp_path / "cut.warc.gz").write_bytes(
        intact_bytes + build_warc_archive([b"three"], 6)[:30]
    )
    rows = records(
        read_warc(spark, str(tmp_path), split_bytes=50, report_damage=True), "offset"
    )
    assert [row["payload"] for row in rows] == [b"one", b"two", None]
    assert (rows[2]["record_type"], rows[2]["offset"], rows[2]["stored_bytes"]) == (
        DAMAGED,
        len(intact_bytes),
        30,
    )


def test_edge_case_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path):
    long_page = " ".join(generate_words(1, 50_000))
    output_dir = str(tmp_path / "web archive")
    pages = [
        (-1, None, None),
        (2, "http://example.com/a b\r\nWARC-Type: x", long_page),
        (2, "http://example.com/a b\r\nWARC-Type: x", long_page),
        (3, "http://example.com/é", long_page),
        (None, "", long_page),
    ]
    assert (
        write_warc(
            with_conflicting_columns(
                create_local_df(spark, pages, TABLE_SCHEMAS["pages"])
            ),
            output_dir,
        )
        == 5
    )
    warc_df = read_warc(spark, output_dir, split_bytes=30_000).select(
        parse_page_id("record_id").alias("page_id"),
        "record_type",
        parse_page_id("refers_to").alias("to"),
        "payload",
        "url",
    )
    actual = [tuple(row.values()) for row in records(warc_df, "page_id")]
    assert actual[:4] == [
        (-1, "response", None, b"", "urn:riskloom:page:-1"),
        *[(2, "revisit", 3, None, "http://example.com/a%20b%0D%0AWARC-Type:%20x")] * 2,
        (3, "response", None, long_page.encode(), "http://example.com/é"),
    ]
    assert [row[:4] for row in actual[4:]] == [
        (None, "response", None, long_page.encode())
    ]
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in tmp_path.rglob("*.warc.gz")
    )
    with pytest.raises(FileExistsError):
        write_warc(create_local_df(spark, pages, TABLE_SCHEMAS["pages"]), output_dir)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        write_warc(create_local_df(spark, [], TABLE_SCHEMAS["pages"]), str(tmp_path))
        == 0
    )
    assert read_warc(spark, str(tmp_path)).count() == 0
