"""WARC I/O: a sink that deduplicates payloads and a source that splits files by byte range.

Tasks open files through `pyarrow.fs`, so the folder must be accessible to both Spark and PyArrow: on a shared
mount, HDFS or an object store.
"""

import base64
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    regexp_extract,
    sequence,
    sha1,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.frames import working_tables
from riskloom.llm.text import null_as_empty
from riskloom.llm.warc_format import DAMAGED, Archive, Record, encode_record, message
from riskloom.plans.skew import get_shuffle_partitions
from riskloom.sources.files import COMMIT_MARKER, Folder

SPLIT_BYTES = 2**26

_PAGE_URN_PREFIX = "urn:riskloom:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BUFFER_BYTES = 2**20
_BATCH_BYTES = 2**23
_BATCH_ROWS = 256
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "content_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    compression_level: int = 4,
) -> int:
    """Write `page_id`, `url` and `html` rows as WARC records to a new or empty folder and return the record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest `page_id` becomes a response
    record and the others become revisit records that refer to it. Each task writes one hidden temporary file and then
    renames it, so retries are idempotent.

    A null `html` becomes an empty payload, and a null `url` defaults to the record's URN. Whitespace and control
    characters in URLs are percent-encoded. Duplicate rows produce duplicate records. A page with a null `page_id` is
    always a response and never the target of a revisit. Other columns are ignored.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty.")
    pages = pages.select(
        col("page_id").cast("bigint"),
        "url",
        null_as_empty("html").cast("binary").alias("payload"),
    )
    pages = pages.withColumn("digest", sha1("payload"))
    with working_tables(spark, "warc") as persist:
        is_eligible = (length("payload") >= min_revisit_bytes) & col(
            "page_id"
        ).isNotNull()
        digests = persist(pages.where(is_eligible).select("page_id", "digest"))
        responses = digests.groupBy("digest").agg(
            F.max("page_id").alias("original"), count("*").alias("copies")
        )
        revisits = digests.join(
            persist(responses.where("copies > 1").drop("copies")), "digest"
        )
        # Include page_id in the join key so that a heavily duplicated payload doesn't skew a single partition.
        joined = pages.join(
            persist(revisits.where("page_id < original").distinct()),
            ["page_id", "digest"],
            "left",
        )
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        counts = joined.mapInArrow(
            partial(_write_file, target.create().uri, date, compression_level),
            "records bigint",
        )
        record_count = counts.agg(zeroifnull(F.sum("records"))).first()[0]
    target.write_text(COMMIT_MARKER, "")
    return record_count


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    report_damage: bool = False,
) -> DataFrame:
    """Read the `*.warc.gz` files at `path` in splits of `split_bytes`, without requiring an index.

    Each task scans its split for the gzip magic bytes, validates candidates by decoding them, and reads the records
    that start in the split. Returns `path`, `offset`, `stored_bytes`, `record_type`, `record_id`, `refers_to`, `url`,
    `date`, `content_type`, `payload_bytes`, `payload_digest` (hex SHA-1) and `payload`. Revisit records have no payload
    and take size and digest from their headers; otherwise both are computed from the payload. Missing headers are null.

    An empty folder returns no rows. A corrupt or truncated file raises an error with its path and byte offset. With
    `report_damage`, each unreadable byte range becomes one `damaged` row with no payload, and reading resumes after it.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .where("length > 0")
    )
    starts = explode(
        sequence(lit(0).cast("bigint"), col("length") - 1, lit(split_bytes))
    )
    splits = files.select("path", "length", starts.alias("start")).repartition(
        get_shuffle_partitions(spark)
    )
    return splits.mapInArrow(
        partial(_read_ranges, split_bytes, report_damage),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the `page_id` from a record id written by `write_warc`. Return null for any other id."""
    return regexp_extract(record_id, rf"^<{_PAGE_URN_PREFIX}(-?\d+)>$", 1).try_cast(
        "bigint"
    )


def _locate(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))


def _write_file(
    folder: str, date: str, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        batch.slice(start, _BATCH_ROWS).to_pylist()
        for batch in batches
        for start in range(0, batch.num_rows, _BATCH_ROWS)
    )
    if (first_page := next(pages, None)) is None:
        return
    task, (fs, root), record_count = TaskContext.get(), _locate(folder), 0
    temp_path = f"{root}/_attempt-{task.taskAttemptId()}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for page in chain([first_page], pages):
            file.write(_encode_page_record(page, date, level))
            record_count += 1
    fs.move(temp_path, f"{root}/part-{task.partitionId():06d}.warc.gz")
    yield pa.record_batch({"records": [record_count]})


def _encode_page_record(page: dict, date: str, level: int) -> bytes:
    urn = _PAGE_URN_PREFIX + (
        f"sha1:{page['digest']}" if page["page_id"] is None else str(page["page_id"])
    )
    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_HEADER_CHARS.sub(
            lambda match: quote(match[0]), page["url"] or urn
        ),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_PAGE_URN_PREFIX}{page['original']}>",
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    return encode_record(
        headers,
        message(
            "HTTP/1.1 200 OK", http_headers, b"" if is_revisit else page["payload"]
        ),
        level,
    )


def _read_ranges(
    split_bytes: int, report_damage: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, path = _locate(split["path"])
        rows, buffered_bytes = [], 0
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as file:
            archive = Archive(file, split["length"], split["path"])
            for record in archive.records_starting_in(
                split["start"], split["start"] + split_bytes, report_damage
            ):
                rows.append(_record_to_row(split["path"], record))
                buffered_bytes += len(record.block) + record.end - record.offset
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(path: str, record: Record) -> dict:
    headers, (http_headers, payload) = record.headers, record.http_parts()
    if headers.get("warc-type") == "revisit":
        content_length = http_headers.get("content-length", "")
        payload = None
        size = int(content_length) if content_length.isdecimal() else None
        digest = _digest_to_hex(headers.get("warc-payload-digest", ""))
    elif headers.get("warc-type") == DAMAGED:
        payload = size = digest = None
    else:
        size = len(payload)
        digest = hashlib.sha1(payload, usedforsecurity=False).hexdigest()
    return {
        "path": path,
        "offset": record.offset,
        "stored_bytes": record.end - record.offset,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "content_type": (http_headers or headers).get("content-type"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _digest_to_hex(labelled_digest: str) -> str | None:
    """Convert a SHA-1 digest header value to hex. Archives may encode it as either Base32 or Base16."""
    match = re.fullmatch(
        r"sha1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", labelled_digest.lower()
    )
    return match and (match[2] or base64.b32decode(match[1], casefold=True).hex())
