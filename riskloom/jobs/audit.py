"""Append-only audit log of each transaction's decision and the model that made it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    when,
)

from riskloom.functions.clock import to_date, current_timestamp_ntz
from riskloom.functions.stats import sigmoid
from riskloom.ml.linear import PLAIN_FEATURE_SET, read_models
from riskloom.plans.skew import broadcast_if_small
from riskloom.schema import PAYMENT_FEATURES, PAYMENT_KEY, SCORE, TABLES
from riskloom.sources.tables import (
    build_date_partition_filter,
    read_or_empty,
    write_by_date,
)
from riskloom.sources.topic import parse_messages
from riskloom.streaming.alerts import AlertSink
from riskloom.streaming.feeds import Feed, is_timely
from riskloom.streaming.sinks import StreamingTable, read_batches, write_batch
from riskloom.workspace import cached

DECISION_COLUMNS = (
    "decision_date",
    "rollout_id",
    "model_version",
    "threshold",
    SCORE,
    "decision",
)

_MESSAGE_LOG_SCHEMA = (
    "message_id bigint, decision_date date, rollout_id bigint, model_version bigint, threshold double, "
    f"{SCORE} double, decision string, transaction_id string, user_id bigint, event_time timestamp_ntz, "
    "amount double, scored_at timestamp_ntz"
)
# Caps the broadcast at about 30 MB of model coefficients.
_MAX_BROADCAST_PERIODS = 100_000


def log_decisions(
    transactions: DataFrame, models: DataFrame, rollouts: DataFrame, log_dir: str
) -> DataFrame:
    """Append decisions for records not yet logged, partitioned by date, and return the full log.

    Logged decisions are immutable, even if models or rollouts change later.
    """
    spark = transactions.sparkSession
    decisions = decide(transactions, models, rollouts).select(
        "record_id", *DECISION_COLUMNS
    )
    logged = read_or_empty(spark, log_dir, decisions.schema)
    dates = transactions.select(to_date("received_at").alias("decision_date"))
    new_decisions = decisions.join(
        logged.filter(build_date_partition_filter(dates, "decision_date")),
        "record_id",
        "anti",
    )
    write_by_date(new_decisions, log_dir, "decision_date")
    return read_or_empty(spark, log_dir, decisions.schema).select(*decisions.columns)


def audit_topic(
    messages: Feed,
    models_path: str,
    rollouts_path: str,
    progress_dir: str,
    output_dir: str,
) -> StreamingTable:
    """Log a decision for each message in the micro-batch in which it arrives, and return the `decisions` log.

    Models and rollouts are reloaded for each batch, so promotions and rollbacks take effect without a restart.
    Rejected messages are logged as `invalid` or `untimely`. The `audited_alerts` are derived from the log, so they
    match it even if a batch is retried after a rollback.
    """
    log_dir = f"{output_dir}/decisions"
    reject_reason = when(col("status") != "ok", "invalid").when(
        ~is_timely(), "untimely"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Models are saved before their rollouts, so reading rollouts first ensures each one's model is found.
        rollouts = read_or_empty(spark, rollouts_path, TABLES["model_rollouts"])
        models = read_models(spark, models_path)
        with cached(batch):
            decisions = decide(batch, models, rollouts, reject_reason).withColumn(
                "scored_at", current_timestamp_ntz()
            )
            write_batch(
                decisions.select(
                    "message_id", *DECISION_COLUMNS, *PAYMENT_KEY, "scored_at"
                ),
                log_dir,
                batch_id,
            )
        logged = read_batches(
            spark, log_dir, _MESSAGE_LOG_SCHEMA, range(batch_id, batch_id + 1)
        )
        audited_alerts(output_dir).deliver(
            logged.filter("decision = 'alert'"), batch_id
        )

    parsed = parse_messages(messages.rows).drop("payload")
    query = (
        messages.writer(parsed, f"{progress_dir}/checkpoint")
        .foreachBatch(process_batch)
        .start()
    )
    return StreamingTable(
        query, lambda: read_batches(messages.spark, log_dir, _MESSAGE_LOG_SCHEMA)
    )


def audited_alerts(output_dir: str) -> AlertSink:
    return AlertSink(
        output_dir, "message_id bigint, model_version bigint, threshold double"
    )


def decide(
    payments: DataFrame,
    models: DataFrame,
    rollouts: DataFrame,
    reject_reason: Column | None = None,
) -> DataFrame:
    """Add `DECISION_COLUMNS` using the plain-feature model and threshold that were live when each row was received.

    `decision` is `alert` or `pass` for scored rows, `no_model` if no model was live, or `unscored` if an input is null.
    A non-null `reject_reason` overrides the decision and leaves the score null.
    """
    dated_payments = payments.withColumn("decision_date", to_date("received_at"))
    reject_reason = lit(reject_reason)
    received_at = col("received_at")
    is_live = (received_at >= col("live_from")) & (
        col("live_until").isNull() | (received_at < col("live_until"))
    )
    logit_terms = (
        f"if(slope_{name} IS NULL, 0, slope_{name} * {name})"
        for name in PAYMENT_FEATURES
    )
    decision = (
        when(col("intercept").isNull(), "no_model")
        .when(col(SCORE).isNull(), "unscored")
        .when(col(SCORE) > col("threshold"), "alert")
        .otherwise("pass")
    )
    schedule = _build_daily_schedule(rollouts, models, dated_payments)
    return (
        dated_payments.join(
            schedule, (col("decision_date") == col("live_date")) & is_live, "left"
        )
        .withColumn(
            SCORE,
            when(
                reject_reason.isNull(),
                sigmoid(expr(" + ".join(["intercept", *logit_terms]))),
            ),
        )
        .withColumn("decision", coalesce(reject_reason, decision))
        .select(*payments.columns, *DECISION_COLUMNS)
    )


def _build_daily_schedule(
    rollouts: DataFrame, models: DataFrame, dated_payments: DataFrame
) -> DataFrame:
    """Explode each rollout and its model into one row per live date, turning the as-of join into an equi-join."""
    min_date, max_date = dated_payments.agg(
        F.min("decision_date"), F.max("decision_date")
    ).first()
    live_until = lead("live_from").over(Window.orderBy("live_from", "rollout_id"))
    start = greatest(to_date("live_from"), lit(min_date).cast("date"))
    end = least(to_date("live_until"), lit(max_date).cast("date"))
    periods = rollouts.withColumn("live_until", live_until).filter(
        (start <= end) & lit(min_date is not None)
    )
    daily_rollouts = periods.withColumn("live_date", explode(sequence(start, end)))
    max_rows = rollouts.count() + ((max_date - min_date).days if min_date else 0)
    return broadcast_if_small(
        daily_rollouts.join(_pivot_coefficients(models), "model_version", "left"),
        max_rows,
        _MAX_BROADCAST_PERIODS,
    )


def _pivot_coefficients(models: DataFrame) -> DataFrame:
    """Pivot each plain-feature model's coefficients into one column per feature, with null for unused features."""
    coefficients = transform(
        "terms", lambda term: struct(term["feature"], term["weight"] / term["std"])
    )
    return (
        models.filter(col("feature_set") == PLAIN_FEATURE_SET)
        .withColumn("slopes", map_from_entries(coefficients))
        .selectExpr(
            "model_version",
            "intercept",
            *[f"slopes['{name}'] AS slope_{name}" for name in PAYMENT_FEATURES],
        )
    )
