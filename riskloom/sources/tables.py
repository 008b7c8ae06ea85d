"""Parquet tables: the standard inputs, job outputs, and small tables built from Python values."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.schema import TABLES
from riskloom.session import run_in_parallel
from riskloom.sources.files import Folder

_JOURNAL_FILE = "_replacing.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str, non_null_columns: Sequence[str] = ()
) -> DataFrame:
    """Read a standard table with its declared schema, dropping rows with a null in any of `non_null_columns`."""
    return drop_null_rows(
        spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name)),
        non_null_columns,
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_scores(
    spark: SparkSession, data_dir: str, non_null_columns: Sequence[str] = ()
) -> DataFrame:
    """Read the score table with one row per record and model."""
    return deduplicate_scores(
        read_table(spark, data_dir, "model_scores", non_null_columns)
    )


def deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Drop exact duplicates left by retried writes. Filter first: later filters are not pushed below this shuffle."""
    return scores.dropDuplicates(["record_id", "model_name"])


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this filter is pushed down to the Parquet scan."""
    return (
        df.where(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))
        if columns
        else df
    )


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python tuples as a local relation, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not Folder(spark, path).exists():
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def publish_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table `name` in `output_dir` with `df` and read it back."""
    path = f"{output_dir}/{name}"
    df.write.save(
        path,
        "parquet",
        "overwrite",
        list(partition_by),
        partitionOverwriteMode="static",
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Publish independent tables in parallel. Pass a callable if building a table's plan triggers Spark jobs."""

    def build_and_publish(name: str) -> DataFrame:
        table = tables[name]
        return publish_table(
            table if isinstance(table, DataFrame) else table(), output_dir, name
        )

    return dict(
        zip(
            tables,
            run_in_parallel(
                spark, [partial(build_and_publish, name) for name in tables]
            ),
            strict=True,
        )
    )


def write_by_date(
    df: DataFrame, path: str, date_column: str, mode: str = "append"
) -> None:
    """Write `df` partitioned by date; mode `overwrite` replaces only the partitions present in `df`.

    Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
    """
    writer = df.hint("rebalance", date_column).write.partitionBy(date_column)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.mode(mode).parquet(path)


def overwrite_with_journal(
    store: Folder, df: DataFrame, write: Callable[[DataFrame], None]
) -> None:
    """Call `write` to overwrite the data in `store` that `df` derives from, without losing data in a crash.

    `df` is first staged and recorded in a journal, so `resume_pending_overwrite` can finish an interrupted write.
    """
    staging = store.create_own("draft")
    try:
        df.write.parquet(f"{staging.path}/rows")
    except Exception:
        staging.remove()
        raise
    store.write_json(
        _JOURNAL_FILE, {"draft": f"{staging.path.rpartition('/')[2]}/rows"}
    )
    resume_pending_overwrite(store, write)
    staging.remove()


def resume_pending_overwrite(store: Folder, write: Callable[[DataFrame], None]) -> None:
    """Complete the pending `overwrite_with_journal` recorded in the store's journal, if there is one."""
    if (
        staging_path := store.exists(_JOURNAL_FILE)
        and store.read_json(_JOURNAL_FILE)["draft"]
    ):
        write(store.spark.read.parquet(f"{store.path}/{staging_path}"))
        store.write_json(_JOURNAL_FILE, {"draft": None})


def build_date_partition_filter(df: DataFrame, date_column: str) -> Column:
    """Build a filter for the dates in `df`, which enables partition pruning on a date-partitioned table."""
    return col(date_column).isin(
        [row[0] for row in df.select(date_column).distinct().collect()]
    )
