"""Reference dates and derived inputs shared by the built-in queries."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.detector import Detector
from riskloom.operators.features import training_features
from riskloom.sources.tables import read_table, table_path
from riskloom.streaming.replay import MESSAGE_ORDER, Replay
from riskloom.workspace import new_temp_path

# Epoch for `time_s` (00:00 on a Monday).
HISTORY_START = datetime(2025, 3, 3)

# The first week is the baseline against which drift is measured.
BASELINE_END = date(2025, 3, 10)

RETENTION_RUN_DATE = date(2025, 3, 24)
RETENTION_DAYS = 14


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payment history and add the engineered training features."""
    return training_features(
        read_table(spark, data_dir, "card_history", ["user_id", "time_s"])
    )


def topic_replay(spark: SparkSession, data_dir: str) -> Replay:
    """Create a replay that streams the captured topic messages in arrival order."""
    return Replay(
        read_table(spark, data_dir, "topic_messages").drop("topic_partition"),
        MESSAGE_ORDER,
    )


def saved_model_detector(
    spark: SparkSession, data_dir: str, outputs: Sequence[str]
) -> Detector:
    """Create a detector with the saved velocity model and a new working directory."""
    work_dir = new_temp_path(spark, "detector")
    return Detector(
        spark,
        table_path(data_dir, "saved_models"),
        f"{work_dir}/progress",
        work_dir,
        outputs,
    )
