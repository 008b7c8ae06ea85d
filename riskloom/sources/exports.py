"""CSV I/O for labelled history: the raw anonymised export and the typed export with user and merchant IDs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    element_at,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    replace,
    size,
    split,
    when,
    xxhash64,
)

from riskloom.functions.stats import null_as_false
from riskloom.schema import COMPONENTS, LABEL, TABLES

# Column names and types for the raw export's 31 fields (Time, V1 to V28, Amount and Class).
RAW_FIELDS = {
    "time_s": "double",
    **dict.fromkeys(COMPONENTS, "double"),
    "amount": "double",
    LABEL: "int",
}
REJECTION_STATUSES = ("bad_field_count", "bad_value")
NUM_SYNTHETIC_USERS = 1000

_PADDING_PATTERN = '[ "]*+'
_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_FIELD_PATTERN = f"{_PADDING_PATTERN}(?:{_NUMBER_PATTERN})?+{_PADDING_PATTERN}"
_NUMERIC_ROW_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(RAW_FIELDS) - 1}}}\r?\z"
)
_NO_QUOTED_COMMA_PATTERN = r'\A(?:[^"]*+"[^",]*+(?:"|\z))*+[^"]*+\z'
_HEADER_PATTERN = r'\A *+(?:Time|" *+Time *+") *+(?:,|\r?\z)'
_BLANK_LINE_PATTERN = r"(?U)\A\s*+\z"
_QUOTED_FIELD_PATTERN = '"[^"]*+"?'


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Recursively read the text files under `path` as `line_id`, `file_name` and `line_text`."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_name"),
        col("value").alias("line_text"),
    )


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write stored lines back to text files, partitioned by `file_name`."""
    sorted_df = lines_df.sortWithinPartitions("file_name", "line_id")
    sorted_df.select("file_name", "line_text").write.partitionBy("file_name").text(path)


def parse_raw_export(lines_df: DataFrame) -> DataFrame:
    """Add a `status` to every line and, for `ok` lines, the typed `RAW_FIELDS` and a synthetic `user_id`.

    The other statuses are `blank`, `header` and those in `REJECTION_STATUSES`. Spark's CSV reader is too permissive
    here: it accepts `NaN` and `1d` as numbers, and drops a file's first line whether or not it is a header.
    """
    text = col("line_text")
    values = col("_numbers")
    stripped_text = replace(replace(replace(text, lit(" ")), lit('"')), lit("\r"))
    is_well_formed = text.rlike(_NUMERIC_ROW_PATTERN) & text.rlike(
        _NO_QUOTED_COMMA_PATTERN
    )
    parsed_values = when(is_well_formed, split(stripped_text, ",")).try_cast(
        "array<double>"
    )
    has_overflow = greatest(array_max(values), -array_min(values)) == float("inf")
    has_invalid_value = null_as_false(has_overflow | ~element_at(values, -1).isin(0, 1))
    field_count = size(split(regexp_replace(text, _QUOTED_FIELD_PATTERN, ""), ","))
    status = (
        when(values.isNotNull() & ~has_invalid_value, "ok")
        .when(text.rlike(_BLANK_LINE_PATTERN), "blank")
        .when(text.rlike(_HEADER_PATTERN), "header")
        .when(field_count != len(RAW_FIELDS), "bad_field_count")
        .otherwise("bad_value")
    )
    valid_values = when(col("status") == "ok", values)
    fields = {
        name: valid_values[index].cast(data_type)
        for index, (name, data_type) in enumerate(RAW_FIELDS.items())
    }
    return (
        lines_df.withColumn("_numbers", parsed_values)
        .withColumn("status", status)
        .withColumns(fields)
        .select(
            *lines_df.columns,
            "status",
            synthetic_user_id().alias("user_id"),
            *RAW_FIELDS,
        )
    )


def synthetic_user_id(num_users: int = NUM_SYNTHETIC_USERS) -> Column:
    """Hash the first three components to a user ID in [0, `num_users`), or return null if any of them is null."""
    v1, v2, v3 = map(col, COMPONENTS[:3])
    all_non_null = v1.isNotNull() & v2.isNotNull() & v3.isNotNull()
    return when(all_non_null, pmod(xxhash64(v1, v2, v3), lit(num_users)))


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with the `card_history` schema, failing on a mismatched header or malformed row."""
    return spark.read.csv(
        path,
        schema=TABLES["card_history"],
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def write_history_csv(history_df: DataFrame, path: str) -> None:
    history_df.write.csv(path, header=True)
