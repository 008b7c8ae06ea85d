"""PII protection: salted tokens for analytics and authenticated encryption for storage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_replace,
    repeat,
    right,
    sha2,
    when,
)

from riskloom.functions.clock import HOUR, period_start
from riskloom.functions.risk import amount_bin
from riskloom.functions.text import trim_to_null
from riskloom.plans.skew import salted_join
from riskloom.sources.tables import create_local_df

PERSONAL_FIELDS = ("full_name", "email", "card_number", "support_note")
KEY_BYTES = 32
VISIBLE_CARD_DIGITS = 4


def pseudonymize(
    transactions: DataFrame, cardholders: DataFrame, salt: str
) -> DataFrame:
    """Return records with a tokenized user ID and email, a masked card number, and a binned time and amount."""
    salt_prefix = _secret_column(transactions.sparkSession, f"{salt}:".encode())

    def tokenize(value: Column) -> Column:
        return sha2(concat(salt_prefix, value.cast("string").cast("binary")), 256)

    accounts = cardholders.select(
        "user_id",
        tokenize(lower(trim_to_null("email"))).alias("email_token"),
        mask_card(col("card_number")).alias("card_masked"),
    )
    return salted_join(transactions, accounts, ["user_id"], "record_id").select(
        "record_id",
        tokenize(col("user_id")).alias("user_token"),
        "email_token",
        "card_masked",
        period_start("event_time", HOUR).alias("event_hour"),
        amount_bin(col("amount")).alias("amount_bin"),
    )


def mask_card(card_number: Column) -> Column:
    """Strip non-digits and mask all but the last four digits. Return null if there are no digits."""
    digits = regexp_replace(card_number, "[^0-9]", "")
    mask = repeat(lit("*"), length(digits) - VISIBLE_CARD_DIGITS)
    return when(digits != "", concat(mask, right(digits, lit(VISIBLE_CARD_DIGITS))))


def encrypt_fields(
    cardholders: DataFrame, key: bytes, fields: Sequence[str] = PERSONAL_FIELDS
) -> DataFrame:
    """Encrypt text fields with AES-256-GCM and a random nonce per value, so equal values encrypt differently.

    The user ID and field name are bound as additional authenticated data (AAD), so a ciphertext copied to
    another user or field fails to decrypt.
    """
    secret = _aes_key(cardholders.sparkSession, key)
    return cardholders.withColumns(
        {
            name: aes_encrypt(
                col(name).cast("binary"), secret, lit("GCM"), aad=_field_aad(name)
            )
            for name in fields
        }
    )


def decrypt_fields(
    encrypted: DataFrame, key: bytes, fields: Sequence[str] = PERSONAL_FIELDS
) -> DataFrame:
    """Decrypt the output of `encrypt_fields`. A wrong key or a tampered ciphertext fails the query."""
    secret = _aes_key(encrypted.sparkSession, key)
    return encrypted.withColumns(
        {name: _decrypt_column(col(name), secret, _field_aad(name)) for name in fields}
    )


def decrypt_to_long_format(
    encrypted: DataFrame, key: bytes, fields: Sequence[str] = PERSONAL_FIELDS
) -> DataFrame:
    """Unpivot to one row per user and `field_name` with a non-null `ciphertext`, adding the `recovered` plaintext."""
    long_df = encrypted.unpivot(
        "user_id", list(fields), "field_name", "ciphertext"
    ).filter("ciphertext IS NOT NULL")
    secret = _aes_key(encrypted.sparkSession, key)
    return long_df.withColumn(
        "recovered",
        _decrypt_column(col("ciphertext"), secret, _field_aad(col("field_name"))),
    )


def _decrypt_column(ciphertext: Column, secret: Column, aad: Column) -> Column:
    return aes_decrypt(ciphertext, secret, lit("GCM"), aad=aad).cast("string")


def _field_aad(field: Column | str) -> Column:
    return concat_ws("/", col("user_id"), lit(field)).cast("binary")


def _aes_key(spark: SparkSession, key: bytes) -> Column:
    if len(key) != KEY_BYTES:
        raise ValueError(f"The key must have {KEY_BYTES} bytes, got {len(key)}.")
    return _secret_column(spark, key)


def _secret_column(spark: SparkSession, value: bytes) -> Column:
    """Wrap a secret in a scalar subquery. A literal would leak into query plans and event logs."""
    return create_local_df(spark, [(value,)], "secret binary").scalar()
