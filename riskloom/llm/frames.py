"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, lit, transform

from riskloom.session import session_settings
from riskloom.workspace import staged

Materializer = Callable[[DataFrame], DataFrame]


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a query's shuffle files as soon as it ends. Useful for table writes."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def working_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that checkpoints a DataFrame to a table on shared storage, valid until the context exits.

    The table survives executor loss, so its upstream shuffle files are deleted immediately. It also lets adaptive
    query execution split skewed join partitions, which it cannot do when one side is an unmaterialized aggregate.
    """

    def checkpoint(df: DataFrame) -> DataFrame:
        with shuffle_cleanup(spark):
            return stack.enter_context(staged(df, label))

    with ExitStack() as stack:
        yield checkpoint


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def long_array_literal(values: Sequence[int]) -> Column:
    """Build a constant `array<bigint>` column from a single JSON literal, avoiding one call per element."""
    return from_json(lit(json.dumps([int(value) for value in values])), "array<bigint>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once regardless of how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]
