"""The payment topic's wire format: one flat JSON object per message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    get,
    inline_outer,
    isnull,
    json_array_length,
    lit,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from riskloom.functions.clock import parse_timestamp
from riskloom.schema import COMPONENTS, PAYMENT_KEY

# Maps each typed column to its case-sensitive JSON key.
JSON_FIELD_NAMES = {
    "transaction_id": "transaction_id",
    "user_id": "user_id",
    "event_time": "timestamp",
    "amount": "amount",
    **{name: name.upper() for name in COMPONENTS},
}
MESSAGE_FIELDS = (*PAYMENT_KEY, *COMPONENTS)
RAW_MESSAGE_SCHEMA = "message_id bigint, received_at timestamp_ntz, payload string"

_NUMERIC_FIELDS = ("amount", *COMPONENTS)

# The id is read as a variant because a string field would coerce any JSON value to a string.
_MESSAGE_TYPE = (
    "struct<transaction_id: variant, user_id: bigint, timestamp: string, {}>".format(
        ", ".join(f"{JSON_FIELD_NAMES[name]}: double" for name in _NUMERIC_FIELDS)
    )
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"
JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add `status` and the typed `MESSAGE_FIELDS` to a table or stream with a `payload` column.

    A payload that isn't exactly one JSON object is `malformed`. A field that is missing, null or of the wrong
    type is parsed as null and makes the message `incomplete`. Otherwise it is `ok`. Extra keys are ignored.
    """
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in MESSAGE_FIELDS))
    status = (
        when(isnull("_is_object"), "malformed")
        .when(is_complete, "ok")
        .otherwise("incomplete")
    )
    # Inlining a one-element array stops predicate pushdown from duplicating the parser in each downstream condition.
    parsed = messages.select(
        "*", inline_outer(_parse_single_json_object(col("payload")))
    )
    return parsed.select(*messages.columns, status.alias("status"), *MESSAGE_FIELDS)


def encode_messages(transactions: DataFrame) -> DataFrame:
    """Serialize stored transactions as `RAW_MESSAGE_SCHEMA` messages, which `parse_messages` decodes losslessly."""
    content = struct(*[col(name).alias(key) for name, key in JSON_FIELD_NAMES.items()])
    payload = to_json(content, JSON_TIMESTAMP_OPTIONS)
    return transactions.select(
        col("record_id").alias("message_id"), "received_at", payload.alias("payload")
    )


def _parse_single_json_object(payload: Column) -> Column:
    """Parse the payload into a one-element array. The element is null unless the payload is exactly one object.

    `from_json` ignores trailing content after the first value. To detect it, the payload is wrapped in an array
    with a sentinel that holds its checksum, and is accepted only if that sentinel is parsed as the second element.
    """
    checksum = xxhash64(payload)
    wrapped = concat(
        lit("["), payload, lit(',{"user_id":'), checksum.cast("string"), lit("}]")
    )

    def unwrap(pair: Column) -> Column:
        message = get(pair, 0)
        checksum_matches = get(pair, 1)["user_id"] == checksum
        # A syntax error inside a variant only nulls that field, so a message without an id is revalidated.
        is_valid_json = (
            message["transaction_id"].isNotNull()
            | json_array_length(wrapped).isNotNull()
        )
        return when(
            checksum_matches & message.isNotNull() & is_valid_json,
            _cast_message_fields(message),
        )

    return transform(
        array(from_json(wrapped, f"array<{_MESSAGE_TYPE}>", _STRICT_JSON_OPTIONS)),
        unwrap,
    )


def _cast_message_fields(message: Column) -> Column:
    raw_id = message["transaction_id"]
    raw_timestamp = message["timestamp"]
    fields = {
        "_is_object": lit(True),
        "transaction_id": when(
            schema_of_variant(raw_id) == "STRING", raw_id.cast("string")
        ),
        "user_id": message["user_id"],
        "event_time": when(
            raw_timestamp.rlike(_TIMESTAMP_PATTERN), parse_timestamp(raw_timestamp)
        ),
        **{
            name: _finite_or_null(message[JSON_FIELD_NAMES[name]])
            for name in _NUMERIC_FIELDS
        },
    }
    return struct(*[value.alias(name) for name, value in fields.items()])


def _finite_or_null(number: Column) -> Column:
    return when(F.abs(number) < float("inf"), number)
