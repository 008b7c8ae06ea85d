"""Evaluate the streaming detector against ground-truth outcomes that arrive days later and may be corrected."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.functions.clock import to_date
from riskloom.jobs.detector import Detector
from riskloom.operators.outcomes import daily_quality, get_latest_outcomes
from riskloom.schema import TABLES
from riskloom.session import repeating
from riskloom.sources.tables import build_date_partition_filter
from riskloom.streaming.carried import KeyedTable, BatchMetadataLog
from riskloom.streaming.feeds import Feed
from riskloom.streaming.sinks import read_batches, await_all_queries, write_batch

REFRESH_SECONDS = 10

_METRICS_SCHEMA = (
    "event_date date, n_messages bigint, n_unresolved bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
    "precision_score double, recall_score double, f1_score double, false_positive_rate double, total_cost bigint"
)


@dataclass(frozen=True)
class QualityTracker:
    """Maintains the `daily_quality` table in a detector's output directory. Requires the detector's `scores` output.

    Scores and outcome reports are persisted on arrival. Each refresh recomputes the dates affected by new data, so
    the metrics do not depend on arrival order and replaying a batch is idempotent.
    """

    detector: Detector

    def run(
        self, messages: Feed, reports: Feed, refresh_seconds: float = REFRESH_SECONDS
    ) -> None:
        """Run the detector and consume outcome reports until both feeds end or the process is interrupted."""
        with repeating(self.refresh, refresh_seconds):
            await_all_queries(
                self.detector.start(messages), self._store_reports(reports)
            )

    def figures(self) -> DataFrame:
        return self._table.read(self.detector.spark)

    def refresh(self) -> None:
        detector = self.detector
        spark = self.detector.spark
        progress_log = BatchMetadataLog(f"{detector.progress_dir}/quality")
        processed_batch_ids = {
            "scores": -1,
            "reports": -1,
            **progress_log.before(spark),
        }
        latest_batch_ids = {
            "scores": detector.last_batch(),
            "reports": self._stored_reports.last_batch(spark),
        }
        new_batches = {
            name: range(processed_batch_ids[name] + 1, batch_id + 1)
            for name, batch_id in latest_batch_ids.items()
        }
        if not any(new_batches.values()):
            return

        scores = detector.scores()
        new_reports = self._reports(new_batches["reports"])
        matched_scores = _filter_by_id_range(scores, new_reports).join(
            new_reports.select("message_id").distinct(), "message_id", "semi"
        )
        date_columns = {"event_date": to_date("event_time")}
        is_affected = build_date_partition_filter(
            matched_scores.unionByName(
                detector.scores(new_batches["scores"])
            ).withColumns(date_columns),
            "event_date",
        )
        affected_scores = scores.withColumns(date_columns).filter(is_affected)
        outcomes = get_latest_outcomes(
            _filter_by_id_range(self._reports(), affected_scores)
        )
        revision = sum(batch_id + 1 for batch_id in latest_batch_ids.values())
        self._table.upsert(
            daily_quality(affected_scores.join(outcomes, "message_id", "left")),
            revision,
        )
        progress_log.save(spark, revision, latest_batch_ids)

    @property
    def _table(self) -> KeyedTable:
        schema = StructType.fromDDL(_METRICS_SCHEMA)
        return KeyedTable(
            f"{self.detector.output_dir}/daily_quality", schema, "event_date"
        )

    @property
    def _stored_reports(self) -> BatchMetadataLog:
        return BatchMetadataLog(f"{self.detector.progress_dir}/reports/stored")

    def _reports(self, batches: range | None = None) -> DataFrame:
        table_dir = f"{self.detector.output_dir}/reports"
        return read_batches(
            self.detector.spark, table_dir, TABLES["message_outcomes"], batches
        )

    def _store_reports(self, reports: Feed) -> StreamingQuery:
        def write_reports(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch, f"{self.detector.output_dir}/reports", batch_id)
            self._stored_reports.save(batch.sparkSession, batch_id)

        writer = reports.writer(
            reports.rows, f"{self.detector.progress_dir}/reports/checkpoint"
        )
        return writer.foreachBatch(write_reports).start()


def _filter_by_id_range(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter `df` to the `message_id` range of `reference_df`, so predicate pushdown can skip old Parquet files."""
    return df.filter(
        col("message_id").between(
            *reference_df.agg(F.min("message_id"), F.max("message_id")).first()
        )
    )
