"""Tests for parsing raw text and messages into typed tables, and for the history store. Corrupt lines are synthetic."""

import csv
import json
import math
import re
import shutil
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from riskloom.jobs import ingest
from riskloom.queries import features, features_sql, ingestion, ingestion_sql
from riskloom.schema import PAYMENT_KEY
from riskloom.sources.exports import RAW_FIELDS, REJECTION_STATUSES
from riskloom.sources.history_store import HistoryStore
from riskloom.sources.tables import create_local_df, read_table
from riskloom.sources.topic import JSON_FIELD_NAMES, parse_messages
from riskloom.streaming.feeds import kafka_records_to_messages
from tests.support import (
    assert_same_rows,
    at,
    get_file_mtimes,
    to_indexed_pandas,
    get_query_plan,
    records,
    run_sql,
    read_arrow_table,
)


def reference_parse_line(text: str) -> tuple[str, list]:
    null_values = [None] * len(RAW_FIELDS)
    if not text.strip():
        return "blank", null_values
    fields = [
        field.strip(' "') for field in next(csv.reader([text], skipinitialspace=True))
    ]
    if fields[0] == "Time":
        return "header", null_values
    if len(fields) != len(RAW_FIELDS):
        return "bad_field_count", null_values
    if not all(
        re.fullmatch(r"([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?", field)
        for field in fields
    ):
        return "bad_value", null_values
    values = [float(field) if field else None for field in fields]
    is_valid = values[-1] in (0, 1, None) and all(
        math.isfinite(value or 0) for value in values
    )
    return ("ok", values) if is_valid else ("bad_value", null_values)


def test_csv_parsing_matches_reference_parser(spark, any_dir):
    lines = records(read_arrow_table(any_dir, "history_lines"), "line_id")
    for row, line in zip(
        records(ingestion.history_csv_ingest(spark, any_dir), "line_id"),
        lines,
        strict=True,
    ):
        assert (
            row["status"],
            [row[name] for name in RAW_FIELDS],
        ) == reference_parse_line(line["line_text"])
        assert (row["user_id"] is None) == (None in (row["v1"], row["v2"], row["v3"]))


def test_synthetic_user_ids_are_deterministic_and_uniformly_distributed(
    spark, large_dir
):
    ids_by_components = to_indexed_pandas(
        ingestion.history_csv_ingest(spark, large_dir), "line_id"
    ).groupby(["v1", "v2", "v3"])["user_id"]
    assert set(ids_by_components.nunique()) == {1}
    user_ids = ids_by_components.first()
    assert (user_ids.min(), user_ids.max()) == (0, 999)
    assert user_ids.quantile([0.25, 0.5, 0.75]).tolist() == pytest.approx(
        [250, 500, 750], abs=25
    )


def test_invalid_lines_are_quarantined_and_rerun_overwrites_outputs(
    spark, awkward_dir, tmp_path
):
    lines_df = read_table(spark, awkward_dir, "history_lines")
    ingest.ingest_raw_export(lines_df, tmp_path)
    statuses_df = ingest.ingest_raw_export(lines_df, tmp_path).select(
        "line_id", col("status").alias("reason")
    )
    rejected_df = lines_df.join(
        statuses_df.where(col("reason").isin(*REJECTION_STATUSES)), "line_id"
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), rejected_df)
    assert (
        ingest.read_ingested_history(spark, tmp_path).count()
        == statuses_df.where("reason = 'ok'").count()
    )


def test_raw_export_features_match_typed_history_features(spark, any_dir, tmp_path):
    ingest.ingest_raw_export(read_table(spark, any_dir, "history_lines"), tmp_path)
    sql = f"WITH card_history AS (FROM '{tmp_path}/history/*.parquet') {features_sql.TRAINING_FEATURES}"
    assert_same_rows(
        features.raw_export_features(spark, any_dir), run_sql(any_dir, sql)
    )


def test_malformed_log_lines_are_quarantined_with_raw_text(
    spark, awkward_dir, tmp_path
):
    lines_df = read_table(spark, awkward_dir, "alert_lines")
    invalid_df = ingest.ingest_alert_log(lines_df, tmp_path).where("NOT is_valid")
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        *lines_df.columns
    )
    assert_same_rows(quarantined_df, lines_df.join(invalid_df, "line_id", "semi"))


def test_message_encoding_round_trips(spark, any_dir):
    transactions = records(read_arrow_table(any_dir, "card_txns"), "record_id")
    messages = records(ingestion.topic_replay_encode(spark, any_dir), "record_id")
    for message, transaction in zip(messages, transactions, strict=True):
        payload = json.loads(message["payload"])
        if "timestamp" in payload:
            payload["timestamp"] = datetime.fromisoformat(payload["timestamp"])
        assert payload == {
            key: transaction[name]
            for name, key in JSON_FIELD_NAMES.items()
            if transaction[name] is not None
        }
        assert [message[name] for name in PAYMENT_KEY] == [
            transaction[name] for name in PAYMENT_KEY
        ]


def test_message_parsing_enforces_strict_json_and_field_types(spark):
    valid_fields = dict.fromkeys(JSON_FIELD_NAMES.values(), "1") | {
        "transaction_id": '"T1"',
        "timestamp": '"2025-03-04T10:11:12"',
    }
    cases = {
        "ok": {
            "amount": ["-0", "1E2", "9" * 30],
            "transaction_id": [r'"é"', '""'],
            "other": ['{"V1": [[]]}'],
        },
        "incomplete": {
            "amount": ['"NaN"', '"1"', '""', "1e999", "true", "[1]", "{}"],
            "user_id": ["1.0", "1e2", "9" * 30, '"1"'],
            "transaction_id": ["7", '{"a": 1, "a": 2}', '["T1"]', "null"],
            "event_time": [
                "20250304",
                '"2025-03-04T10:11:60"',
                '"2025-03-04T10:11:12.1234567"',
                '{"a": 1}',
            ],
        },
        "malformed": {
            "amount": [
                "NaN",
                "-Infinity",
                "01",
                "+1",
                "1.",
                ".5",
                "",
                "1 /* note */",
                "[1,]",
            ],
            "transaction_id": ["'T1'", "T1", r'"\q"', '"line\nbreak"', "[NaN]", "[1,]"],
            "other": ["NaN", r'"\q"', "1,", "{"],
        },
    }
    expected = {}
    for status, fields in cases.items():
        for name, value in (
            (name, value) for name, values in fields.items() for value in values
        ):
            entries = [
                f'"{key}": {text}'
                for key, text in (
                    valid_fields | {JSON_FIELD_NAMES.get(name, name): value}
                ).items()
            ]
            null_fields = {
                "ok": [],
                "incomplete": [name],
                "malformed": list(JSON_FIELD_NAMES),
            }[status]
            expected[f" {{{', '.join(entries)}}}\n"] = (value, status, null_fields)

    rows = records(
        parse_messages(create_local_df(spark, zip(expected), "payload string"))
    )
    actual = [
        (
            expected[row["payload"]][0],
            row["status"],
            [key for key in row if row[key] is None],
        )
        for row in rows
    ]
    assert [outcome for outcome in actual if outcome not in expected.values()] == []


def test_kafka_records_get_unique_ids_and_end_of_millisecond_timestamps(spark):
    kafka_records = [
        (partition, 7, at(hours=5).replace(tzinfo=UTC), '{"é": 1}'.encode())
        for partition in (0, 2)
    ]
    kafka_df = create_local_df(
        spark,
        kafka_records,
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    first, second = records(kafka_records_to_messages(kafka_df), "message_id")
    assert first == {
        "message_id": 7,
        "received_at": at(hours=5, microseconds=999),
        "payload": '{"é": 1}',
    }
    assert second["message_id"] > 7


def test_history_store_handles_overlapping_repeated_and_out_of_order_loads(
    spark, awkward_dir, tmp_path
):
    transactions_df = read_table(spark, awkward_dir, "card_txns")
    store = HistoryStore(spark, str(tmp_path))
    store.load(transactions_df.where("record_id > 300 OR event_time < '2025-03-09'"))
    first_day_mtimes = get_file_mtimes(tmp_path / "payments" / "event_date=2025-03-03")
    store.load(transactions_df.where("record_id < 600"))
    assert (
        get_file_mtimes(tmp_path / "payments" / "event_date=2025-03-03")
        == first_day_mtimes
        != {}
    )

    all_mtimes = get_file_mtimes(tmp_path)
    store.load(transactions_df)
    assert get_file_mtimes(tmp_path) == all_mtimes
    assert_same_rows(
        store.daily_totals(),
        run_sql(awkward_dir, ingestion_sql.STORED_PAYMENTS_PER_DATE),
    )
    assert_same_rows(
        store.rejected(),
        transactions_df.where("transaction_id IS NULL OR event_time IS NULL"),
    )
    assert re.search(
        r"PartitionFilters: \[.*2025-03-09",
        get_query_plan(store.payments(date(2025, 3, 9))),
    )


def test_crash_during_partition_overwrite_loses_no_payments(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def crash_between_delete_and_move(*_):
        shutil.rmtree(tmp_path / "payments" / "event_date=2025-03-09")
        raise OSError("made-up crash")

    transactions_df = read_table(spark, awkward_dir, "card_txns")
    store = HistoryStore(spark, str(tmp_path))
    store.load(transactions_df.where("record_id < 500"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(HistoryStore, "_replace_dates", crash_between_delete_and_move)
        store.load(transactions_df.where("record_id >= 500"))
    store.load(transactions_df.where("record_id >= 500"))
    assert_same_rows(
        store.daily_totals(),
        run_sql(awkward_dir, ingestion_sql.STORED_PAYMENTS_PER_DATE),
    )
