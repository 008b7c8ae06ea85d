"""Deduplicated transaction history, partitioned by event date."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct

from riskloom.functions.clock import to_date
from riskloom.functions.stats import total
from riskloom.schema import PAYMENT_KEY, TABLES
from riskloom.session import run_in_parallel
from riskloom.sources.files import Folder
from riskloom.sources.tables import (
    drop_null_rows,
    build_date_partition_filter,
    read_or_empty,
    overwrite_with_journal,
    resume_pending_overwrite,
    write_by_date,
)

_DELIVERY_SCHEMA = "record_id bigint, transaction_id string, user_id bigint, event_time timestamp_ntz, amount double, event_date date"
_PAYMENT_SCHEMA = f"{TABLES['card_txns']}, n_deliveries bigint, event_date date"
_REQUIRED_COLUMNS = ("transaction_id", "event_time")


@dataclass(frozen=True)
class HistoryStore:
    """Transaction history stored as three tables under one directory.

    `payments` holds the first delivery of each payment and its delivery count; a date partition is rebuilt when
    it receives a new delivery. `deliveries` tracks the ID and payment key of every accepted record to prevent
    double counting. `rejected` quarantines records with a null `transaction_id` or `event_time`.

    Loads are idempotent and may contain overlapping data or arrive out of order, but must not run concurrently.
    A failed load loses no data and can be completed by rerunning it.
    """

    spark: SparkSession
    path: str

    def load(self, transactions_df: DataFrame) -> None:
        """Merge `card_txns` records into the store. Partitions without new records are not rewritten."""
        run_in_parallel(
            self.spark,
            [
                lambda: self._accept(transactions_df),
                lambda: self._quarantine(transactions_df),
            ],
        )

    def payments(self, event_date: date | None = None) -> DataFrame:
        """Read all payments, or only the partition for `event_date`."""
        payments_df = read_or_empty(
            self.spark, f"{self.path}/payments", _PAYMENT_SCHEMA
        )
        return (
            payments_df
            if event_date is None
            else payments_df.filter(col("event_date") == event_date)
        )

    def rejected(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/rejected", TABLES["card_txns"])

    def daily_totals(self) -> DataFrame:
        """Return payment, delivery and late-arrival counts and the total amount for each event date.

        A payment is late if it was first received after its event date.
        """
        return (
            self.payments()
            .groupBy("event_date")
            .agg(
                count("*").alias("n_payments"),
                F.sum("n_deliveries").alias("n_deliveries"),
                count_if(to_date("received_at") > col("event_date")).alias("n_late"),
                total("amount").alias("total_amount"),
            )
        )

    def _accept(self, transactions_df: DataFrame) -> None:
        store_dir = Folder(self.spark, self.path)
        resume_pending_overwrite(store_dir, self._replace_dates)
        incoming_df = drop_null_rows(transactions_df, _REQUIRED_COLUMNS).withColumn(
            "event_date", to_date("event_time")
        )
        is_incoming_date = build_date_partition_filter(incoming_df, "event_date")
        existing_deliveries_df = self._deliveries().filter(is_incoming_date)
        new_deliveries_df = incoming_df.select(*existing_deliveries_df.columns).join(
            existing_deliveries_df, "record_id", "anti"
        )
        write_by_date(new_deliveries_df, f"{self.path}/deliveries", "event_date")

        # Reconciling delivery counts also finds partitions left stale by an earlier failed attempt at this load.
        deliveries_df = self._deliveries()
        payments_df = self.payments()
        deltas_df = payments_df.select("event_date", "n_deliveries").union(
            deliveries_df.select("event_date", lit(-1))
        )
        stale_dates_df = (
            deltas_df.filter(is_incoming_date)
            .groupBy("event_date")
            .agg(F.sum("n_deliveries").alias("n"))
            .filter("n <> 0")
        )
        is_stale_date = build_date_partition_filter(stale_dates_df, "event_date")
        records_df = payments_df.drop("n_deliveries").unionByName(incoming_df)
        rebuilt_df = _deduplicate_payments(
            records_df.filter(is_stale_date), deliveries_df.filter(is_stale_date)
        )
        if not deliveries_df.filter(is_stale_date).isEmpty():
            overwrite_with_journal(store_dir, rebuilt_df, self._replace_dates)

    def _replace_dates(self, payments_df: DataFrame) -> None:
        write_by_date(payments_df, f"{self.path}/payments", "event_date", "overwrite")

    def _deliveries(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/deliveries", _DELIVERY_SCHEMA)

    def _quarantine(self, transactions_df: DataFrame) -> None:
        invalid_df = transactions_df.filter(
            " OR ".join(f"{name} IS NULL" for name in _REQUIRED_COLUMNS)
        )
        new_rejects_df = invalid_df.join(self.rejected(), "record_id", "anti")
        if not new_rejects_df.isEmpty():
            new_rejects_df.hint("rebalance").write.mode("append").parquet(
                f"{self.path}/rejected"
            )


def _deduplicate_payments(records_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Keep the earliest record for each payment and count its deliveries in a single aggregation."""
    keys = ["event_date", *PAYMENT_KEY]
    order_columns = ["received_at", "record_id"]
    details = struct(
        *order_columns, *records_df.drop(*keys, *order_columns).columns
    ).alias("details")
    return (
        records_df.select(*keys, details)
        .unionByName(deliveries_df.select(*keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.min("details").alias("first"),
            count_if(isnull("details")).alias("n_deliveries"),
        )
        .filter("first IS NOT NULL")
        .select(*keys, "first.*", "n_deliveries")
    )
