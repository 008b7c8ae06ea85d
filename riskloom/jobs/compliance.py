"""User erasure and data retention jobs that run on persistent table copies.

Each copy lives in a fixed directory with a marker file and is reopened by later runs. An existing directory without
the marker is rejected, so neither job can modify its source data. Deleting the sources is their owner's responsibility.
"""

import warnings
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from riskloom.functions.clock import to_date
from riskloom.plans.skew import salted_join
from riskloom.session import run_in_parallel
from riskloom.sources.files import Folder, OwnFolder
from riskloom.sources.tables import (
    create_local_df,
    read_table,
    overwrite_with_journal,
    resume_pending_overwrite,
    write_by_date,
)
from riskloom.workspace import staged

TABLES_WITH_USERS = ("cardholders", "card_txns", "card_history", "model_scores")

_MARKER_FILE = "_stored_copy"
_ERASURE_SCHEMA = (
    "table_name string, rows_before bigint, rows_erased bigint, users_erased bigint, rows_kept bigint, "
    "users_kept bigint"
)


class _Census(NamedTuple):
    """Row and distinct user counts for a table, split by whether the user requested erasure."""

    rows_to_erase: int
    users_to_erase: int
    other_rows: int
    other_users: int

    @classmethod
    def of(cls, df: DataFrame, users: DataFrame) -> "_Census":
        user_counts = (
            df.groupBy("user_id")
            .count()
            .join(users.withColumn("asked", lit(True)), "user_id", "left")
        )
        agg_exprs = []
        for condition in (isnotnull("asked"), isnull("asked")):
            agg_exprs += [
                zeroifnull(F.sum(when(condition, col("count")))),
                count(when(condition, col("user_id"))),
            ]
        return cls(*user_counts.agg(*agg_exprs).first())


class _ManagedTable:
    """A persistent copy of `source` named `name`. The first job to run writes it, omitting the rows to be deleted."""

    def __init__(self, name: str, source: DataFrame, parent_dir: str):
        self.name, self._source = name, source
        self._folder = Folder(source.sparkSession, f"{parent_dir}/{name}")
        if not self._folder.exists(_MARKER_FILE):
            if self._folder.exists():
                raise FileExistsError(
                    f"{self._folder.path} exists and is not a stored copy."
                )
            self._folder.write_text(_MARKER_FILE, "")

    @property
    def path(self) -> str:
        return f"{self._folder.path}/rows"

    def read(self) -> DataFrame:
        return self._folder.spark.read.schema(self._source.schema).parquet(self.path)


class ErasableTable(_ManagedTable):
    """A persistent table copy that supports deleting rows by `user_id`."""

    def erase(self, users: DataFrame) -> tuple:
        """Delete all rows for `users`, verify that none remain, and return the counts. `users` must be distinct."""
        resume_pending_overwrite(self._folder, self._write)
        is_committed = self._folder.is_committed("rows")
        df = self.read() if is_committed else self._source
        before = after = _Census.of(df, users)
        if before.rows_to_erase or not is_committed:
            retained = salted_join(
                df, users, ["user_id"], df.columns[0], "anti"
            ).select(*df.columns)
            if is_committed:
                overwrite_with_journal(self._folder, retained, self._write)
            else:
                self._write(retained)
            after = _Census.of(self.read(), users)
        if after.rows_to_erase or after.other_rows != before.other_rows:
            raise RuntimeError(f"Erasure left {self.path} with {after}, from {before}.")
        if orphaned_entries := [
            name for name in self._folder.names() if name != "rows"
        ]:
            warnings.warn(
                f"Remove {orphaned_entries} from {self._folder.path}, left by an interrupted run.",
                stacklevel=2,
            )
        rows_before = before.rows_to_erase + before.other_rows
        return (
            self.name,
            rows_before,
            before.rows_to_erase,
            before.users_to_erase,
            after.other_rows,
            after.other_users,
        )

    def _write(self, df: DataFrame) -> None:
        df.write.parquet(self.path, "overwrite")


def open_erasable_tables(
    spark: SparkSession, data_dir: str, parent_dir: str
) -> list[ErasableTable]:
    """Open or initialise a copy of each standard table that contains user IDs."""
    return [
        ErasableTable(name, read_table(spark, data_dir, name), parent_dir)
        for name in TABLES_WITH_USERS
    ]


def erase_users(tables: list[ErasableTable], requests: DataFrame) -> DataFrame:
    """Apply all erasure requests to every table and return the deleted and retained counts per table."""
    spark = requests.sparkSession
    with staged(
        requests.filter("user_id IS NOT NULL").select("user_id").distinct(), "erased"
    ) as users:
        return create_local_df(
            spark,
            run_in_parallel(spark, [partial(table.erase, users) for table in tables]),
            _ERASURE_SCHEMA,
        )


class PurgeResult(NamedTuple):
    """Expired dates that were deleted or never written, and expired partition paths that the owner must delete."""

    removed: list[str]
    left_to_owner: list[str]


class RetentionTable(_ManagedTable):
    """A persistent copy of transactions partitioned by `store_date`: the event date, or the received date if null."""

    def __init__(self, transactions: DataFrame, parent_dir: str):
        with_store_date = transactions.withColumn(
            "store_date", to_date(coalesce("event_time", "received_at"))
        )
        super().__init__("transactions", with_store_date, parent_dir)
        self._made_here: OwnFolder | None = None

    def purge(self, run_date: date, retention_days: int) -> PurgeResult:
        """Drop partitions dated more than `retention_days` before `run_date`, without rewriting retained rows.

        The library only deletes directories it created in the current run. If an earlier run wrote the copy, the
        expired partition paths are returned for the storage owner to delete.
        """
        if retention_days < 0:
            raise ValueError(
                f"The retention period cannot be negative, got {retention_days}."
            )
        cutoff_date = run_date - timedelta(days=retention_days)
        if not self._folder.is_committed("rows"):
            self._made_here = OwnFolder(self._folder, "rows")
            is_retained = col("store_date") >= cutoff_date
            write_by_date(self._source.filter(is_retained), self.path, "store_date")
            skipped_dates = (
                self._source.filter(~is_retained)
                .select("store_date")
                .distinct()
                .collect()
            )
            return PurgeResult(sorted(str(day) for (day,) in skipped_dates), [])

        partition_dates = Folder(self._folder.spark, self.path).partition_values(
            "store_date"
        )
        expired_dates = [
            day for day in partition_dates if date.fromisoformat(day) < cutoff_date
        ]
        if self._made_here is None:
            return PurgeResult(
                [], [f"{self.path}/store_date={day}" for day in expired_dates]
            )
        for day in expired_dates:
            self._made_here.remove(f"store_date={day}")
        return PurgeResult(expired_dates, [])
