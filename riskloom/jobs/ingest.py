"""Ingest raw text into typed tables, quarantine malformed records, and export transactions as topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskloom.schema import TABLES
from riskloom.sources.alerts import parse_log
from riskloom.sources.exports import RAW_FIELDS, REJECTION_STATUSES, parse_raw_export
from riskloom.sources.tables import publish_tables
from riskloom.sources.topic import (
    RAW_MESSAGE_SCHEMA,
    JSON_TIMESTAMP_OPTIONS,
    encode_messages,
)
from riskloom.workspace import materialize


def ingest_raw_export(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write `history` (the feature job's input) and `quarantine`; return every line's status and parsed fields."""
    is_rejected = col("status").isin(*REJECTION_STATUSES)
    parsed = materialize(
        parse_raw_export(lines).withColumn(
            "line_text", when(is_rejected, col("line_text"))
        ),
        "export",
    )
    tables = {
        "history": parsed.filter("status = 'ok'").select(
            col("line_id").alias("row_id"), "user_id", *RAW_FIELDS
        ),
        "quarantine": parsed.filter(is_rejected).select(
            *lines.columns, col("status").alias("reason")
        ),
    }
    publish_tables(lines.sparkSession, tables, output_dir)
    return parsed.drop("file_name", "line_text")


def read_ingested_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rows accepted by `ingest_raw_export` using the `card_history` schema. They have no merchant data."""
    return spark.read.schema(TABLES["card_history"]).parquet(f"{output_dir}/history")


def ingest_alert_log(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid lines to `alerts` and invalid lines to `quarantine`; return their union without the raw text."""
    parsed = parse_log(lines)
    tables = {
        "alerts": parsed.filter("is_valid").drop("line_text"),
        "quarantine": parsed.filter("NOT is_valid").select(
            "line_id", "is_valid", "line_text"
        ),
    }
    published = publish_tables(lines.sparkSession, tables, output_dir)
    return published["alerts"].unionByName(
        published["quarantine"].drop("line_text"), allowMissingColumns=True
    )


def export_topic_messages(transactions: DataFrame, output_dir: str) -> DataFrame:
    """Write transactions to `messages` as UTF-8 JSON Lines in the detector's input format, and read them back."""
    path = f"{output_dir}/messages"
    encode_messages(transactions).write.options(**JSON_TIMESTAMP_OPTIONS).json(
        path, mode="overwrite", encoding="UTF-8"
    )
    return transactions.sparkSession.read.options(**JSON_TIMESTAMP_OPTIONS).json(
        path, schema=RAW_MESSAGE_SCHEMA
    )
