"""Tests for audit logging, privacy, erasure and retention. The keys and salts are dummy test values."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, lit

from riskloom.jobs.audit import log_decisions
from riskloom.jobs.compliance import RetentionTable, erase_users, open_erasable_tables
from riskloom.operators import privacy
from riskloom.queries import compliance
from riskloom.sources.tables import publish_table, read_table
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    to_indexed_pandas,
    get_query_plan,
    records,
    read_arrow_table,
)

KEY = b"made-up key for the tests only.."


def test_decision_log_is_append_only_without_duplicates(spark, awkward_dir, tmp_path):
    tables = ("card_txns", "saved_models", "model_rollouts")
    transactions_df, models_df, rollouts_df = (
        read_table(spark, awkward_dir, name) for name in tables
    )
    initial_log = log_decisions(
        transactions_df.where("record_id < 400"), models_df, rollouts_df, str(tmp_path)
    ).toArrow()
    initial_mtimes = get_file_mtimes(tmp_path)

    log_df = log_decisions(
        transactions_df,
        models_df,
        rollouts_df.withColumn("threshold", lit(0.0)),
        str(tmp_path),
    )
    assert initial_mtimes.items() < get_file_mtimes(tmp_path).items()
    assert all(name.startswith("decision_date=") for name in get_file_mtimes(tmp_path))
    assert_same_rows(log_df.where("record_id < 400"), initial_log)
    assert_same_rows(log_df.select("record_id"), transactions_df.select("record_id"))


def test_pii_encryption_round_trips_with_unique_ciphertexts(spark, any_dir):
    fields_pdf = to_indexed_pandas(
        compliance.encrypt_personal_data(spark, any_dir), "user_id", "field_name"
    )
    accounts = records(read_arrow_table(any_dir, "cardholders"))
    plaintexts = {
        (row["user_id"], name): row[name]
        for row in accounts
        for name in privacy.PERSONAL_FIELDS
    }
    assert fields_pdf["recovered"].to_dict() == {
        cell: text for cell, text in plaintexts.items() if text is not None
    }
    assert fields_pdf["ciphertext"].is_unique


def test_rejects_invalid_keys_and_tampered_or_reassigned_ciphertexts(
    spark, awkward_dir, tmp_path
):
    cardholders_df = read_table(spark, awkward_dir, "cardholders")
    encrypted_df = publish_table(
        privacy.encrypt_fields(cardholders_df, KEY), tmp_path, "vault"
    )
    assert_same_rows(privacy.decrypt_fields(encrypted_df, KEY), cardholders_df)
    tampered_df = encrypted_df.withColumn("email", concat("email", lit(b"x")))
    wrong_user_df = encrypted_df.withColumn("user_id", col("user_id") + 1)
    for df, key in [
        (encrypted_df, KEY.upper()),
        (tampered_df, KEY),
        (wrong_user_df, KEY),
    ]:
        with pytest.raises(PySparkException, match="AES_CRYPTO_ERROR"):
            privacy.decrypt_fields(df, key).collect()
    with pytest.raises(ValueError, match="32 bytes"):
        privacy.encrypt_fields(cardholders_df, KEY[:16])


def test_secrets_do_not_appear_in_query_plans(spark, awkward_dir):
    transactions_df, cardholders_df = (
        read_table(spark, awkward_dir, name) for name in ("card_txns", "cardholders")
    )
    export_df = privacy.pseudonymize(transactions_df, cardholders_df, salt=KEY.decode())
    for df in (export_df, privacy.encrypt_fields(cardholders_df, KEY)):
        assert KEY.hex()[:16] not in get_query_plan(df).lower()
        assert KEY.decode() not in get_query_plan(df)


def test_erasure_is_incremental_and_idempotent(spark, awkward_dir, tmp_path):
    input_mtimes = get_file_mtimes(awkward_dir)
    requests_df = read_table(spark, awkward_dir, "erasure_requests")
    for batch_df in (requests_df.where("user_id = 3"), requests_df):
        erase_users(open_erasable_tables(spark, awkward_dir, tmp_path), batch_df)
    stored_df = spark.read.schema("user_id bigint").parquet(
        str(tmp_path), recursiveFileLookup=True
    )
    assert stored_df.join(requests_df, "user_id").isEmpty()
    output_mtimes = get_file_mtimes(tmp_path)
    tables = open_erasable_tables(spark, awkward_dir, tmp_path)
    for table in tables:
        source_df = read_table(spark, awkward_dir, table.name)
        assert_same_rows(
            table.read(),
            source_df.join(requests_df, "user_id", "anti").select(*source_df.columns),
        )

    assert {
        row["rows_erased"] for row in erase_users(tables, requests_df).collect()
    } == {0}
    assert (get_file_mtimes(tmp_path), get_file_mtimes(awkward_dir)) == (
        output_mtimes,
        input_mtimes,
    )


def test_rejects_existing_directory_that_is_not_an_erasable_table(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "cardholders").mkdir()
    with pytest.raises(FileExistsError):
        open_erasable_tables(spark, awkward_dir, tmp_path)


def test_purge_removes_only_expired_partitions(spark, awkward_dir, tmp_path):
    transactions_df = read_table(spark, awkward_dir, "card_txns")
    table = RetentionTable(transactions_df, tmp_path)
    assert table.purge(date(2025, 3, 24), 20) == (["2025-03-03"], [])
    retained_mtimes = {
        name: mtime
        for name, mtime in get_file_mtimes(table.path).items()
        if name >= "store_date=2025-03-10"
    }
    assert table.purge(date(2025, 3, 24), 14).removed[-1] == "2025-03-09"

    reopened_table = RetentionTable(transactions_df, tmp_path)
    assert reopened_table.purge(date(2025, 3, 24), 14) == ([], [])
    assert reopened_table.purge(date(2025, 3, 25), 14) == (
        [],
        [f"{table.path}/store_date=2025-03-10"],
    )
    assert get_file_mtimes(table.path) == retained_mtimes != {}
