"""Exactly-once alert delivery to CSV files and a text log, plus console output."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.functions.text import format_alert_log_line, format_alert_message
from riskloom.policy import ALERT_THRESHOLD
from riskloom.schema import SCORE
from riskloom.session import run_in_parallel
from riskloom.sources.alerts import ALERT_CSV, read_alert_files
from riskloom.streaming.feeds import Feed
from riskloom.streaming.sinks import batch_paths, write_batch
from riskloom.workspace import cached

_ALERTS_PER_FILE = 500_000
_ALERT_COLUMNS = (
    f"transaction_id string, user_id bigint, amount double, {SCORE} double, event_time timestamp_ntz, "
    "message string, log_line string"
)


@dataclass(frozen=True)
class AlertSink:
    """A sink that writes per-batch CSV files to `alerts` and one line of text per alert to `alert_log`.

    `key_columns` is the DDL for the columns that identify an alert.
    """

    path: str
    key_columns: str = "record_id bigint, model_name string"

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(f"{self.key_columns}, {_ALERT_COLUMNS}")

    @property
    def files_dir(self) -> str:
        return f"{self.path}/alerts"

    @property
    def log_dir(self) -> str:
        return f"{self.path}/alert_log"

    def deliver(self, alerts: DataFrame, batch_id: int) -> None:
        """Write a batch of alerts to both outputs. Requires a `scored_at` column. An empty batch writes no files."""
        formatted = alerts.withColumns(
            {"message": format_alert_message(), "log_line": format_alert_log_line()}
        )
        with cached(formatted.select(*self.schema.names)) as df:
            # Counting evaluates every partition, which the upstream stateful operators require.
            count = df.count()
            if count == 0:
                return
            coalesced = df.coalesce(math.ceil(count / _ALERTS_PER_FILE))
            run_in_parallel(
                alerts.sparkSession,
                [
                    lambda: write_batch(
                        coalesced, self.files_dir, batch_id, "csv", **ALERT_CSV
                    ),
                    lambda: write_batch(
                        coalesced.select("log_line"), self.log_dir, batch_id, "text"
                    ),
                ],
            )

    def read(self, spark: SparkSession, batch_ids: range | None = None) -> DataFrame:
        """Read the alerts from the given batches, or from all batches by default."""
        paths = (
            [self.files_dir]
            if batch_ids is None
            else batch_paths(spark, self.files_dir, batch_ids)
        )
        return read_alert_files(spark, paths, self.schema)

    def show(
        self, spark: SparkSession, batch_ids: range, limit: int | None = None
    ) -> None:
        """Print the batches' alert count, then all alerts or the top `limit` by score, one partition at a time."""
        alerts = self.read(spark, batch_ids)
        if count := alerts.count():
            print(f"{count} new fraud alerts")
            alerts_to_show = (
                alerts if limit is None else alerts.orderBy(desc(SCORE)).limit(limit)
            )
            for (message,) in alerts_to_show.select("message").toLocalIterator():
                print(" | ".join(message.splitlines()))


def deliver_alerts(
    scores: Feed, progress_dir: str, sink: AlertSink, threshold: float = ALERT_THRESHOLD
) -> StreamingQuery:
    """Deliver one alert per record and model from a `model_scores` stream where duplicates may arrive at any time.

    Alert keys, a small fraction of all scores, are retained indefinitely in Spark's on-disk state store.
    """
    alerts = scores.rows.filter(col(SCORE) > threshold).dropDuplicates(
        ["record_id", "model_name"]
    )
    return (
        scores.writer(alerts, f"{progress_dir}/checkpoint")
        .foreachBatch(sink.deliver)
        .start()
    )
