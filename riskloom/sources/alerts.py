"""Formats and readers for alert output: per-batch CSV files and a text log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, regexp_extract, when
from pyspark.sql.types import StructType

from riskloom.functions.clock import parse_timestamp
from riskloom.functions.text import NULL_PLACEHOLDER
from riskloom.schema import TABLES
from riskloom.sources.exports import read_lines
from riskloom.sources.files import Folder
from riskloom.sources.tables import create_local_df
from riskloom.sources.topic import JSON_TIMESTAMP_OPTIONS

# Standard CSV quoting, configured so that whitespace, empty strings, newlines and microseconds survive a round trip.
ALERT_CSV = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **JSON_TIMESTAMP_OPTIONS,
}

_LOG_LINE_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{6})?): ([^ ]++) - Risk: (\d++\.\d\d)%\z"
)


def read_alert_files(
    spark: SparkSession, paths: Sequence[str], schema: str | StructType
) -> DataFrame:
    """Recursively read the alert CSV files under `paths`, skipping directories that do not exist yet."""
    if not (existing_paths := [path for path in paths if Folder(spark, path).exists()]):
        return create_local_df(spark, [], schema)
    return spark.read.options(**ALERT_CSV).csv(
        existing_paths, schema=schema, recursiveFileLookup=True
    )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the alert log from text files or, if `path` ends in `.parquet`, from a table of stored lines.

    Return an empty DataFrame if the log does not exist, as is the case until the detector's first alert.
    """
    if not Folder(spark, path).exists():
        return create_local_df(spark, [], TABLES["alert_lines"])
    if path.endswith(".parquet"):
        return spark.read.schema(TABLES["alert_lines"]).parquet(path)
    return read_lines(spark, path).drop("file_name")


def parse_log(lines_df: DataFrame) -> DataFrame:
    """Add an `is_valid` flag and parse `logged_at`, `transaction_id` and `risk` from valid log lines.

    The whole line must match, so padded, truncated or concatenated lines are marked invalid rather than misparsed.
    """
    timestamp, transaction_id, risk_pct = (
        regexp_extract("line_text", _LOG_LINE_PATTERN, group) for group in (1, 2, 3)
    )
    is_valid = col("logged_at").isNotNull()
    return lines_df.withColumn("logged_at", parse_timestamp(timestamp)).select(
        *lines_df.columns,
        is_valid.alias("is_valid"),
        "logged_at",
        when(is_valid, nullif(transaction_id, lit(NULL_PLACEHOLDER))).alias(
            "transaction_id"
        ),
        when(is_valid, risk_pct.try_cast("double") / 100).alias("risk"),
    )
