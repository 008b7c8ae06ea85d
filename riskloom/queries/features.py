"""Feature engineering queries for the labelled history and velocity queries for stored transactions."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.detector import backfill_scores
from riskloom.jobs.features import build_feature_table, build_features_from_csv
from riskloom.jobs.ingest import ingest_raw_export, read_ingested_history
from riskloom.operators import features, velocity
from riskloom.schema import LABEL
from riskloom.sources.exports import write_history_csv
from riskloom.sources.tables import read_table, table_path
from riskloom.workspace import new_temp_path, scratch_folder

_FEATURE_COLUMNS = (
    "row_id",
    "user_id",
    "time_s",
    "amount",
    LABEL,
    *features.TRAINING_FEATURES,
)


def batch_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training feature table from a CSV export of the history and read it back from storage."""
    with scratch_folder(spark, "export") as export_dir:
        write_history_csv(
            read_table(spark, data_dir, "card_history"), f"{export_dir.path}/csv"
        )
        features_df = build_features_from_csv(
            spark, f"{export_dir.path}/csv", new_temp_path(spark, "features")
        )
    return features_df.select(*_FEATURE_COLUMNS)


def raw_export_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training feature table from the raw anonymised export, using surrogate keys as user IDs."""
    work_dir = new_temp_path(spark, "features")
    ingest_raw_export(read_table(spark, data_dir, "history_lines"), work_dir)
    return build_feature_table(read_ingested_history(spark, work_dir), work_dir).select(
        *_FEATURE_COLUMNS
    )


def feature_library_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocity, time and amount features, plus rolling statistics over 5, 10 and 30 payments."""
    history = read_table(spark, data_dir, "card_history", ["user_id", "time_s"])
    return (
        features.FeatureSet()
        .transform(history)
        .drop(*history.drop("row_id", "user_id").columns)
    )


def rolling_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each payment, compute percentiles of the user's previous 30 amounts."""
    history = read_table(
        spark, data_dir, "card_history", ["user_id", "time_s", "amount"]
    )
    return features.rolling_percentiles(history).drop(*history.drop("row_id").columns)


def trailing_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each transaction, compute the user's count and spend over trailing 1m, 5m, 1h, 6h and 24h windows."""
    return velocity.trailing_velocity(_read_timestamped_transactions(spark, data_dir))


def velocity_window_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to all of the user's one-hour sliding windows that contain it."""
    return velocity.join_sliding_windows(
        _read_timestamped_transactions(spark, data_dir)
    )


def velocity_per_hour_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's transaction count, spend and distinct merchants by calendar hour and day."""
    return velocity.activity_per_period(_read_timestamped_transactions(spark, data_dir))


def velocity_backfill_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill scores for all stored transactions using the live detector's features and model."""
    transactions = read_table(spark, data_dir, "card_txns")
    return backfill_scores(
        transactions,
        table_path(data_dir, "saved_models"),
        new_temp_path(spark, "backfill"),
    )


def _read_timestamped_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txns", ["user_id", "event_time"])
