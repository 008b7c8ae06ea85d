"""Persist intermediate results on storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.files import Folder, OwnFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if none is set yet.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if not sc.getCheckpointDir():
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskloom-"))
    return configured_dir or sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for temporary files, which are deleted when the application exits."""
    return f"{_get_run_folder(spark, ensure_checkpoint_root(spark)).path}/{prefix}-{uuid.uuid4().hex[:12]}"


def scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Create a temporary directory. When used as a context manager, it is deleted on exit."""
    return _get_run_folder(spark, ensure_checkpoint_root(spark)).create_own(prefix)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a temporary Parquet table and read it back, truncating its lineage."""
    return _write_and_read(df, new_temp_path(df.sparkSession, prefix))


@contextmanager
def staged(df: DataFrame, prefix: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the `with` block exits."""
    with scratch_folder(df.sparkSession, prefix) as folder:
        yield _write_and_read(df, f"{folder.path}/rows")


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage of `df` while preserving its partitioning, for iterative algorithms."""
    ensure_checkpoint_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the `with` block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@cache
def _get_run_folder(spark: SparkSession, root: str) -> OwnFolder:
    folder = Folder(spark, root).create_own("riskloom")
    folder.remove_on_exit()
    return folder
