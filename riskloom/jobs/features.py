"""Build the training input tables from labelled history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast

from riskloom.operators.exploration import means_by_class
from riskloom.operators.features import training_features
from riskloom.operators.sampling import TEST_SHARE, ClassCounts, stratified_split
from riskloom.operators.scaling import compute_stddevs, scaled_vector
from riskloom.policy import DEFAULT_SEED
from riskloom.schema import LABEL, PAYMENT_FEATURES, WEIGHT
from riskloom.session import run_in_parallel
from riskloom.sources.exports import read_history_csv
from riskloom.sources.files import Folder
from riskloom.sources.tables import drop_null_rows, publish_table, publish_tables
from riskloom.workspace import staged

# Engineered features whose per-class means are reported.
REPORTED_FEATURES = (
    "time_since_last_trans",
    "rolling_mean_amount",
    "rolling_std_amount",
    "amount_zscore",
    "unusual_hour",
    "trans_in_last_hour",
    "high_amount_flag",
    "merchant_risk_score",
    "pca_magnitude",
)


def build_features_from_csv(
    spark: SparkSession, csv_dir: str, output_dir: str
) -> DataFrame:
    """Run `build_feature_table` on CSV files with headers, staging the data so that it is parsed only once."""
    with staged(read_history_csv(spark, csv_dir), "history") as history:
        return build_feature_table(history, output_dir)


def build_feature_table(history: DataFrame, output_dir: str) -> DataFrame:
    """Write and return `features`. Also write `feature_means` and `set_aside` (rows with a null user or time)."""
    tables = {
        "features": lambda: training_features(
            drop_null_rows(history, ["user_id", "time_s"])
        ),
        "set_aside": history.filter("user_id IS NULL OR time_s IS NULL"),
    }
    features = publish_tables(history.sparkSession, tables, output_dir)["features"]
    publish_table(
        means_by_class(features, REPORTED_FEATURES), output_dir, "feature_means"
    )
    return features


def build_training_matrix(history: DataFrame, output_dir: str) -> DataFrame:
    """Return complete labelled rows as a class weight and a vector of unit-deviation `features`.

    `scaling.json` keeps the deviations for `scaled_vector` to apply to new rows, with the class weights and
    the number of rows dropped. Weights are counted before the dropping.
    """
    spark = history.sparkSession
    complete_rows = drop_null_rows(history, [LABEL, *PAYMENT_FEATURES])
    class_counts, n_complete, stddevs = run_in_parallel(
        spark,
        [
            lambda: ClassCounts.of(history),
            complete_rows.count,
            lambda: compute_stddevs(complete_rows, PAYMENT_FEATURES),
        ],
    )
    report = {
        "class_weights": class_counts.weights,
        "dropped_rows": class_counts.total - n_complete,
        "deviations": stddevs,
    }
    Folder(spark, output_dir).write_json("scaling.json", report)
    weight = class_counts.row_weight()
    vector = scaled_vector(stddevs)
    return complete_rows.select(
        "row_id", LABEL, weight.alias(WEIGHT), vector.alias("features")
    )


def split_history(
    history: DataFrame,
    output_dir: str,
    test_fraction: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write labelled rows to `sides/side=train` and `sides/side=test`; return them with their split's fraud rate."""
    split = stratified_split(drop_null_rows(history, [LABEL]), test_fraction, seed)
    published = publish_table(split, output_dir, "sides", partition_by=["side"])
    fraud_rates = published.groupBy("side").agg(avg(LABEL).alias("side_fraud_rate"))
    return published.join(broadcast(fraud_rates), "side")
