"""State persisted between micro-batches: batch metadata, snapshot tables and keyed tables.

A retried batch reads the same state as its first attempt. Each new table generation is written to the next directory
in a ring buffer, and only then committed to the metadata log. As a result, readers never see a partial write, their
files are retained for many batches, and storage use stays bounded.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from riskloom.sources.files import Folder
from riskloom.sources.tables import create_local_df

_BATCH_ID_COLUMN = "batch_id"
_RETAINED_GENERATIONS = 8


@dataclass(frozen=True)
class BatchMetadataLog:
    """A log of small JSON files named by batch id. At the retention limit, the oldest file is reused."""

    path: str

    def before(self, spark: SparkSession, batch_id: float = math.inf) -> dict:
        """Return the latest entry before the given batch, including its `batch_id`, or an empty dict if none exists."""
        folder = Folder(spark, self.path)
        earlier_files = [
            name
            for name in folder.names()
            if int(name.removesuffix(".json")) < batch_id
        ]
        return folder.read_json(earlier_files[-1]) if earlier_files else {}

    def last_batch(self, spark: SparkSession) -> int:
        """Return the id of the latest logged batch, or -1 if the log is empty."""
        return self.before(spark).get(_BATCH_ID_COLUMN, -1)

    def save(
        self, spark: SparkSession, batch_id: int, content: Mapping | None = None
    ) -> None:
        """Write the batch's log entry, unless an earlier attempt already did."""
        folder = Folder(spark, self.path)
        name = f"{batch_id:019d}.json"
        if name in (existing_files := folder.names()):
            return
        if len(existing_files) >= _RETAINED_GENERATIONS:
            folder.move(existing_files[0], f"_{name}")
        folder.write_json(name, {**(content or {}), _BATCH_ID_COLUMN: batch_id})


@dataclass(frozen=True)
class _VersionedTable:
    """A table made up of the generations `first` through `last` of a metadata log entry."""

    path: str
    schema: str | StructType
    slots: int

    @property
    def notes(self) -> BatchMetadataLog:
        return BatchMetadataLog(f"{self.path}/notes")

    def read(self, spark: SparkSession, entry: Mapping) -> DataFrame:
        if not entry:
            return create_local_df(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(
            *map(self._slot, range(entry["first"], entry["last"] + 1))
        )

    def write(self, rows: DataFrame, batch_id: int, first: int | None = None) -> None:
        """Write a new generation: a full snapshot, or a delta on top of the generations starting at `first`."""
        latest_entry = self.notes.before(rows.sparkSession)
        if latest_entry.get(_BATCH_ID_COLUMN) == batch_id:
            # Upstream stateful operators commit their state only when the batch is evaluated.
            rows.write.save(format="noop", mode="append")
            return
        last = latest_entry.get("last", -1) + 1
        rows.write.mode("overwrite").parquet(self._slot(last))
        self.notes.save(
            rows.sparkSession,
            batch_id,
            {"first": last if first is None else first, "last": last},
        )

    def _slot(self, generation: int) -> str:
        return f"{self.path}/slot-{generation % self.slots}"


class SnapshotTable:
    """A table that each batch overwrites in full."""

    def __init__(self, path: str, schema: str | StructType):
        self._ring = _VersionedTable(path, schema, _RETAINED_GENERATIONS)

    def before(self, spark: SparkSession, batch_id: float) -> DataFrame:
        """Read the latest snapshot before `batch_id`, or return an empty DataFrame if none exists."""
        return self._ring.read(spark, self._ring.notes.before(spark, batch_id))

    def latest(self, spark: SparkSession) -> DataFrame:
        return self.before(spark, math.inf)

    def last_batch(self, spark: SparkSession) -> int:
        return self._ring.notes.last_batch(spark)

    def save(self, rows: DataFrame, batch_id: int) -> None:
        self._ring.write(rows, batch_id)


class KeyedTable:
    """A merge-on-read table with one current row per `key`, into which batches upsert their changes.

    Each batch writes only a delta, and reads return the latest row per key. Every `compact_every` batches, the table
    is compacted into a full snapshot.
    """

    def __init__(
        self, path: str, schema: StructType, key: str, compact_every: int = 32
    ):
        self._columns = schema.names
        self._key = key
        self._compact_every = compact_every
        self._ring = _VersionedTable(
            path,
            StructType([*schema]).add(_BATCH_ID_COLUMN, "long"),
            compact_every + _RETAINED_GENERATIONS,
        )

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Update or insert rows by key. Batch ids must increase; retrying the latest batch is idempotent."""
        spark = changes.sparkSession
        delta = changes.select(
            *self._columns, lit(batch_id).cast("long").alias(_BATCH_ID_COLUMN)
        )
        entry = self._ring.notes.before(spark, batch_id)
        if entry and entry["last"] - entry["first"] + 1 >= self._compact_every:
            self._ring.write(
                self._newest(self._ring.read(spark, entry).union(delta)), batch_id
            )
        else:
            self._ring.write(delta, batch_id, entry.get("first"))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current rows. A filter on the key is pushed down to the file scan."""
        return self._newest(
            self._ring.read(spark, self._ring.notes.before(spark))
        ).select(self._columns)

    def rows_for(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the latest row written before `batch_id` for each key in `batch`."""
        stored = self._ring.read(
            batch.sparkSession, self._ring.notes.before(batch.sparkSession, batch_id)
        )
        return self._newest(
            stored.join(batch.select(self._key).distinct(), self._key, "semi")
        ).select(self._columns)

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*versions.drop(self._key).columns), _BATCH_ID_COLUMN)
        return (
            versions.groupBy(self._key)
            .agg(latest_row.alias("row"))
            .select(self._key, "row.*")
        )
