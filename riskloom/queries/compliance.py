"""Queries for audit logging, pseudonymization, encryption, erasure and retention."""

import secrets

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import compliance
from riskloom.jobs.audit import log_decisions
from riskloom.operators import privacy
from riskloom.queries.inputs import RETENTION_DAYS, RETENTION_RUN_DATE
from riskloom.sources.tables import publish_table, read_table
from riskloom.workspace import new_temp_path

# This salt is public and for demonstration only; pass a secret salt for production exports.
DEMO_SALT = "demo-salt"


def decision_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return the decision for each transaction, using the model that was live when it was received."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("card_txns", "saved_models", "model_rollouts")
    ]
    return log_decisions(*tables, new_temp_path(spark, "decisions"))


def pseudonymized_export(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Write and return a pseudonymized export of all transactions for analysts, without direct identifiers."""
    transactions_df, cardholders_df = (
        read_table(spark, data_dir, name) for name in ("card_txns", "cardholders")
    )
    return publish_table(
        privacy.pseudonymize(transactions_df, cardholders_df, salt),
        new_temp_path(spark, "export"),
        "transactions",
    )


def encrypt_personal_data(
    spark: SparkSession, data_dir: str, key: bytes | None = None
) -> DataFrame:
    """Encrypt and store each PII field, then decrypt it. Generate an ephemeral key if `key` is omitted."""
    key = secrets.token_bytes(privacy.KEY_BYTES) if key is None else key
    encrypted_df = privacy.encrypt_fields(
        read_table(spark, data_dir, "cardholders"), key
    )
    return privacy.decrypt_to_long_format(
        publish_table(encrypted_df, new_temp_path(spark, "vault"), "cardholders"), key
    )


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all erasure requests to stored copies of the tables and return deleted and retained counts."""
    table_copies = compliance.open_erasable_tables(
        spark, data_dir, new_temp_path(spark, "erasure")
    )
    return compliance.erase_users(
        table_copies, read_table(spark, data_dir, "erasure_requests")
    )


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge expired dates from a stored copy of the transactions and return the remaining rows."""
    retention_table = compliance.RetentionTable(
        read_table(spark, data_dir, "card_txns"), new_temp_path(spark, "retention")
    )
    retention_table.purge(RETENTION_RUN_DATE, RETENTION_DAYS)
    return retention_table.read().select("record_id", "store_date", "user_id", "amount")
