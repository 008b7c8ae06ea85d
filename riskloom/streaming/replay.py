"""Replay a stored table through the streaming jobs for reprocessing or testing."""

import math
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.plans.skew import get_shuffle_partitions
from riskloom.sources.files import Folder
from riskloom.streaming.feeds import CLOSED, Feed, read_end_marker_stream
from riskloom.workspace import scratch_folder

RECORD_ORDER = ("received_at", "record_id")
MESSAGE_ORDER = ("received_at", "message_id")
REPORT_ORDER = ("reported_at", "outcome_id")

_MIN_ROWS_PER_FILE = 2_500
_MAX_ROWS_PER_FILE = 250_000


class Replay:
    """Replay a table as a bounded stream of at least `batches` micro-batches, provided it has enough rows.

    The table is range-partitioned by `order` into files, which `release` moves into the source directory. A second
    directory gets one status file per batch; the last is an end-of-stream marker that flushes all open windows.
    Releasing some batches now and the rest later simulates a stop and restart. Exiting the context manager
    deletes the files. The shared storage must support setting modification times, as HDFS and mounted file systems do.
    """

    def __init__(
        self, df: DataFrame, order: Sequence[str] = RECORD_ORDER, batches: int = 3
    ):
        self._spark = df.sparkSession
        self._schema = df.schema
        row_count = df.count()
        self._files_per_batch = min(
            get_shuffle_partitions(self._spark),
            max(1, row_count // (batches * _MIN_ROWS_PER_FILE)),
        )
        num_files = max(
            batches * self._files_per_batch, math.ceil(row_count / _MAX_ROWS_PER_FILE)
        )

        self._folder = scratch_folder(self._spark, "replay")
        self._inbox, self._status = (
            self._subfolder("inbox").create(),
            self._subfolder("status").create(),
        )
        df.repartitionByRange(num_files, *order).write.parquet(
            self._subfolder("waiting").path
        )
        # Sort by length: Spark names the files part-00000, part-00001 and so on, adding digits as needed.
        self._waiting = sorted(self._subfolder("waiting").names(), key=len)
        self._clock = int(time.time()) * 1000

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def release(self, batches: int | None = None) -> Feed:
        """Publish the next `batches` batches (all by default) and return a feed that reads them."""
        while self._waiting and batches != 0:
            self._release_batch()
            batches = batches and batches - 1
        reader = self._spark.readStream.schema(self._schema).option(
            "maxFilesPerTrigger", self._files_per_batch
        )
        end_marker_df = read_end_marker_stream(self._spark, self._status.path)
        return Feed(
            reader.parquet(self._inbox.path), trigger=None, closing=end_marker_df
        )

    def _release_batch(self) -> None:
        """Publish one batch, setting increasing modification times because the file source reads in that order."""
        batch_files, self._waiting = (
            self._waiting[: self._files_per_batch],
            self._waiting[self._files_per_batch :],
        )
        for name in batch_files:
            self._clock += 1000
            self._folder.move(f"waiting/{name}", f"inbox/{name}")
            self._inbox.set_modified(name, self._clock)
        self._status.write_text(
            f"{self._clock}.txt", "open" if self._waiting else CLOSED
        )
        self._status.set_modified(f"{self._clock}.txt", self._clock)

    def _subfolder(self, name: str) -> Folder:
        return Folder(self._spark, f"{self._folder.path}/{name}")
