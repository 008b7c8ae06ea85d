"""Exploratory queries comparing fraudulent and normal payments in the labelled history."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.exploration import explore_export
from riskloom.jobs.features import REPORTED_FEATURES
from riskloom.operators import exploration
from riskloom.operators.features import training_features
from riskloom.sources.exports import write_lines
from riskloom.sources.tables import read_table
from riskloom.workspace import new_temp_path, scratch_folder


def exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full exploration report for the raw CSV export and return amount statistics per class."""
    with scratch_folder(spark, "export") as export_dir:
        write_lines(
            read_table(spark, data_dir, "history_lines"), f"{export_dir.path}/csv"
        )
        return explore_export(
            spark, f"{export_dir.path}/csv", new_temp_path(spark, "report")
        )


def fraud_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of fraudulent payment amounts."""
    return exploration.fraud_quartiles(read_table(spark, data_dir, "card_history"))


def class_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric columns by their correlation with the fraud label."""
    return exploration.label_correlations(read_table(spark, data_dir, "card_history"))


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount and time histograms for both classes using shared bin edges."""
    return exploration.class_histograms(read_table(spark, data_dir, "card_history"))


def amount_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact amount quartiles, whiskers and outlier counts per class."""
    return exploration.boxplot(read_table(spark, data_dir, "card_history"))


def feature_means_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means of the main engineered features for normal and fraudulent payments."""
    features_df = training_features(
        read_table(spark, data_dir, "card_history", ["user_id", "time_s"])
    )
    return exploration.means_by_class(features_df, REPORTED_FEATURES)
