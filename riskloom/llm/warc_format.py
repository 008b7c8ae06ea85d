"""Encode WARC records (ISO 28500) as gzip members and read the records that start in a byte range."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

DAMAGED = "damaged"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r\n")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_READ_BYTES = 2**14
_SCAN_BYTES = 2**18
# Maximum size of a stored (uncompressed) deflate block, after which a new block header is required.
_STORED_BLOCK_BYTES = 65_535


class Record(NamedTuple):
    """A WARC record spanning file bytes `offset` to `end`. Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and body. A non-HTTP block is returned as the body, with no headers."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return {}, self.block
        return _parse_headers_and_body(self.block)


def message(start_line: str, headers: Mapping[str, object], body: bytes) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    record = (
        message("WARC/1.1", {**headers, "Content-Length": len(block)}, block)
        + _BLANK_LINE
    )
    return zlib.compress(record, level, _GZIP_WBITS)


class Archive:
    """Reader for an open, seekable WARC file of `length` bytes in which each record is a gzip member."""

    def __init__(self, file: BinaryIO, length: int, name: str):
        self._file = file
        self._length = length
        self._name = name

    def records_starting_in(
        self, start: int, end: int, report_damage: bool = False
    ) -> Iterator[Record]:
        """Yield the records that start in the byte range, reading past `end` to complete them.

        The reader stops only at an offset that a later split will accept as a record boundary, so it also reads the
        few records just before corrupt data. Every record is therefore read exactly once. Corruption is never silently
        skipped: it raises, or with `report_damage` yields one `DAMAGED` record extending to where valid records resume.
        """
        offset = self._first_record(start, min(end, self._length)) if start else 0
        if offset is None:
            return
        while offset < self._length and (
            offset < end or not self._begins_chain(offset)
        ):
            record = self._decode(offset)
            if record is None:
                if not report_damage:
                    raise ValueError(
                        f"{self._name} has no intact gzipped WARC record at byte {offset}."
                    )
                resume_offset = (
                    self._first_record(offset + 1, self._length) or self._length
                )
                record = Record(offset, resume_offset, {"warc-type": DAMAGED}, b"")
            yield record
            offset = record.end

    def _first_record(self, start: int, end: int) -> int | None:
        for chunk_start in range(start, end, _SCAN_BYTES):
            self._file.seek(chunk_start)
            chunk = self._file.read(
                min(_SCAN_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1
            )
            for match in re.finditer(_GZIP_MAGIC, chunk):
                if self._begins_chain(chunk_start + match.start()):
                    return chunk_start + match.start()
        return None

    def _begins_chain(self, offset: int) -> bool:
        """Check whether consecutive valid records extend from `offset` to the lookahead limit.

        One valid record is not enough, since a payload may itself be an archive that deflate stored uncompressed.
        """
        lookahead_end = self._horizon(offset)
        while offset < lookahead_end and (record := self._decode(offset)):
            offset = record.end
        return offset >= lookahead_end

    def _horizon(self, offset: int) -> int:
        return min(offset + _STORED_BLOCK_BYTES + 1, self._length)

    def _decode(self, offset: int) -> Record | None:
        """Decode the record at `offset`. Return None if its checksum, version line, headers or length are invalid."""
        self._file.seek(offset)
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        while not decompressor.eof:
            compressed = self._file.read(_READ_BYTES)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not b"WARC/".startswith(content[:5]):
                return None
        headers, body = _parse_headers_and_body(bytes(content))
        block = body.removesuffix(_BLANK_LINE)
        content_length = headers.get("content-length", "")
        if (
            not _VERSION_LINE.match(content)
            or not content_length.isdecimal()
            or int(content_length) != len(block)
        ):
            return None
        return Record(
            offset, self._file.tell() - len(decompressor.unused_data), headers, block
        )


def _parse_headers_and_body(content: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = content.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in _HEADER_CONTINUATION.sub(" ", head.decode(errors="replace")).split(
            "\r\n"
        )[1:]
    )
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}, body
