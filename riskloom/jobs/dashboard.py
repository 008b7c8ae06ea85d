"""Refresh the monitoring dashboard's tables from stored scores or from a running detector."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    sequence,
    when,
    zeroifnull,
)

from riskloom.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    SECONDS_PER_HOUR,
    period_index,
    to_micros,
)
from riskloom.functions.stats import safe_divide
from riskloom.jobs.detector import Detector
from riskloom.operators import monitoring
from riskloom.plans.distributions import equal_width_bin
from riskloom.schema import LABEL, SCORE
from riskloom.session import run_in_parallel, repeating
from riskloom.sources.alerts import parse_log, read_log
from riskloom.sources.exports import read_lines
from riskloom.sources.tables import (
    drop_null_rows,
    publish_tables,
    read_scores,
    table_path,
)
from riskloom.streaming.carried import SnapshotTable
from riskloom.streaming.feeds import Feed
from riskloom.streaming.sinks import batch_paths
from riskloom.workspace import staged

REFRESH_SECONDS = 5
FLOW_MINUTES = 60
RISK_BINS = 50

_LIVE_PANELS = {
    "charts": "panel string, slot bigint, n_rows bigint, n_alerts bigint, risk_sum double, amount_prevented double",
    "headline": (
        "hour_start timestamp_ntz, txns_per_minute double, fraud_rate double, avg_risk_score double, "
        "amount_prevented double, txns_change double, fraud_rate_change double, avg_risk_change double, "
        "prevented_change double"
    ),
    "alert_table": (
        f"message_id bigint, event_time timestamp_ntz, user_id bigint, amount double, {SCORE} double, status string"
    ),
    "logged_alerts": "logged_at timestamp_ntz, transaction_id string, risk double",
}


def refresh_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str, log_path: str | None = None
) -> dict[str, DataFrame]:
    """Overwrite each panel's table in `output_dir` and return the panels by name.

    `log_path` optionally points to a detector's text log and defaults to the stored `alert_lines` table.
    """
    log = parse_log(read_log(spark, log_path or table_path(data_dir, "alert_lines")))
    with staged(
        read_scores(spark, data_dir, [SCORE]).drop("transaction_id", "scored_at"),
        "scores",
    ) as scores:
        timestamped = drop_null_rows(scores, ["event_time"])
        panels = {
            "headline": monitoring.compute_hourly_kpis(timestamped),
            "flow": monitoring.recent_throughput(timestamped),
            "risk_histogram": monitoring.risk_histogram(scores),
            "alert_table": monitoring.latest_alerts(timestamped),
            "quality_cards": monitoring.quality_cards(
                drop_null_rows(timestamped, [LABEL])
            ),
            "logged_alerts": monitoring.latest_logged_alerts(log),
        }
        return publish_tables(spark, panels, output_dir)


@dataclass(frozen=True)
class LiveDashboard:
    """Maintains the dashboard panels in `panel_dir` from a detector's scores and alert log.

    Refreshes are incremental: each panel reads only unprocessed batches and is replaced without disrupting readers.
    """

    detector: Detector
    panel_dir: str

    def run(self, messages: Feed, refresh_seconds: float = REFRESH_SECONDS) -> None:
        """Run the detector with periodic refreshes until the feed ends or the query stops, then refresh once more."""
        with repeating(self.refresh, refresh_seconds):
            self.detector.run(messages)

    def panel(self, name: str) -> DataFrame:
        """Read `charts` (aggregates per hour, minute and risk bin), `headline`, `alert_table` or `logged_alerts`."""
        return self._stored(name).latest(self.detector.spark)

    def overview(self) -> DataFrame:
        """Return message count, alert count, mean risk and alert amount for each chart bucket and each recent alert."""
        alerts = self.panel("alert_table").groupBy(
            lit("alerts").alias("panel"), col("message_id").alias("slot")
        )
        buckets = self.panel("charts").union(alerts.agg(*monitoring.tallies(lit(True))))
        return buckets.select(
            "panel",
            "slot",
            col("n_rows").alias("n_messages"),
            "n_alerts",
            safe_divide("risk_sum", "n_rows").alias("avg_risk_score"),
            col("amount_prevented").alias("alert_amount"),
        )

    def refresh(self) -> None:
        refresh_panel = partial(self._advance, self.detector.last_batch())
        builders = {
            "charts": self._charts,
            "alert_table": self._alert_table,
            "logged_alerts": self._logged_alerts,
        }
        run_in_parallel(
            self.detector.spark,
            [partial(refresh_panel, *entry) for entry in builders.items()],
        )
        refresh_panel("headline", self._headline)

    def _stored(self, name: str) -> SnapshotTable:
        return SnapshotTable(f"{self.panel_dir}/{name}", _LIVE_PANELS[name])

    def _advance(
        self, last_batch_id: int, name: str, build_panel: Callable[[range], DataFrame]
    ) -> None:
        table = self._stored(name)
        if new_batches := range(
            table.last_batch(self.detector.spark) + 1, last_batch_id + 1
        ):
            table.save(build_panel(new_batches), last_batch_id)

    def _charts(self, batches: range) -> DataFrame:
        def bucket_start(width: int) -> Column:
            return period_index(to_micros("event_time"), width) * (width // SECOND)

        risk_bin = equal_width_bin(col(SCORE), lit(0.0), lit(1.0), RISK_BINS)
        buckets = map_from_arrays(
            lit(["headline", "flow", "risk"]),
            array(bucket_start(HOUR), bucket_start(MINUTE), risk_bin),
        )
        exploded = self.detector.scores(batches).select(
            "*", explode(buckets).alias("panel", "slot")
        )
        new_totals = exploded.groupBy("panel", "slot").agg(
            *monitoring.tallies(col("is_fraud") == 1)
        )
        combined = new_totals.union(self.panel("charts"))

        panel = col("panel")
        last_bucket = col("last")
        step = MINUTE // SECOND
        first_minute = last_bucket - (FLOW_MINUTES - 1) * step
        required_buckets = when(
            panel == "flow", sequence(first_minute, last_bucket, lit(step))
        )
        required_buckets = required_buckets.when(
            panel == "risk", sequence(lit(0), lit(RISK_BINS - 1))
        )
        with_last_bucket = combined.withColumn(
            "last", F.max("slot").over(Window.partitionBy("panel"))
        )
        bucket_spine = with_last_bucket.filter("slot = last").select(
            "panel", explode(required_buckets).alias("slot")
        )
        retained = with_last_bucket.filter(
            (panel != "flow") | (col("slot") >= first_minute)
        )
        sums = [zeroifnull(F.sum(name)).alias(name) for name in combined.columns[2:]]
        return (
            retained.unionByName(bucket_spine, allowMissingColumns=True)
            .groupBy("panel", "slot")
            .agg(*sums)
        )

    def _headline(self, _: range) -> DataFrame:
        keys = {
            "model_name": lit("live"),
            "hour": period_index("slot", SECONDS_PER_HOUR),
        }
        hourly_totals = (
            self.panel("charts").filter("panel = 'headline'").withColumns(keys)
        )
        return monitoring.with_hourly_changes(hourly_totals).drop("model_name")

    def _alert_table(self, batches: range) -> DataFrame:
        current_alerts = self.panel("alert_table")
        new_alerts = (
            self.detector.scores(batches)
            .filter("is_fraud = 1")
            .withColumn("status", monitoring.handling_status())
        )
        return (
            current_alerts.union(new_alerts.select(current_alerts.columns))
            .orderBy(desc("event_time"), desc("message_id"))
            .limit(5)
        )

    def _logged_alerts(self, batches: range) -> DataFrame:
        spark = self.detector.spark
        alerts = self.panel("logged_alerts")
        if log_paths := batch_paths(
            spark, self.detector.alert_outputs.log_dir, batches
        ):
            alerts = alerts.union(
                parse_log(read_lines(spark, log_paths))
                .filter("is_valid")
                .select(alerts.columns)
            )
        return alerts.orderBy(*map(desc, alerts.columns)).limit(10)
