"""Queries that ingest raw exports, topic messages and logs into typed tables, and serialize stored transactions."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from riskloom.functions.clock import from_micros, to_micros
from riskloom.jobs import ingest
from riskloom.queries.inputs import topic_replay
from riskloom.schema import PAYMENT_KEY
from riskloom.sources.history_store import HistoryStore
from riskloom.sources.tables import read_table
from riskloom.sources.topic import MESSAGE_FIELDS, parse_messages
from riskloom.streaming.ingest import ingest_topic, read_ingested
from riskloom.streaming.sinks import await_all_queries
from riskloom.workspace import new_temp_path

HISTORY_LOADS = 3


def history_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status of each raw CSV line, with typed fields and a surrogate user ID for valid lines."""
    return ingest.ingest_raw_export(
        read_table(spark, data_dir, "history_lines"), new_temp_path(spark, "ingest")
    )


def topic_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and return each message's status and successfully parsed fields."""
    work_dir = new_temp_path(spark, "topic")
    with topic_replay(spark, data_dir) as topic:
        await_all_queries(
            ingest_topic(topic.release(), f"{work_dir}/progress", work_dir)
        )
    return read_ingested(spark, work_dir).select(
        "message_id", "status", *MESSAGE_FIELDS
    )


def topic_replay_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export stored transactions as topic messages and return each payload with its decoded payment key."""
    messages = ingest.export_topic_messages(
        read_table(spark, data_dir, "card_txns"), new_temp_path(spark, "capture")
    )
    return parse_messages(messages).select(
        col("message_id").alias("record_id"), "payload", *PAYMENT_KEY
    )


def alert_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the alert log into typed columns, flagging invalid lines."""
    return ingest.ingest_alert_log(
        read_table(spark, data_dir, "alert_lines"), new_temp_path(spark, "log")
    )


def history_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load transactions into a history store in arrival order and return its daily totals."""
    transactions = read_table(spark, data_dir, "card_txns")
    arrival_us = to_micros("received_at")
    min_us, max_us = transactions.agg(
        zeroifnull(F.min(arrival_us)), zeroifnull(F.max(arrival_us))
    ).first()
    boundaries = [
        min_us + (max_us + 1 - min_us) * i // HISTORY_LOADS
        for i in range(HISTORY_LOADS + 1)
    ]
    store = HistoryStore(spark, new_temp_path(spark, "history"))
    for start, end in pairwise(from_micros(lit(boundary)) for boundary in boundaries):
        store.load(
            transactions.filter(
                (col("received_at") >= start) & (col("received_at") < end)
            )
        )
    return store.daily_totals()
