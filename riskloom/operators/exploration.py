"""Exploratory data analysis of labelled history, comparing fraudulent and normal payments."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    covar_samp,
    desc_nulls_last,
    first,
    floor,
    inline,
    lit,
    row_number,
    signum,
    struct,
    when,
    zeroifnull,
)

from riskloom.functions.stats import (
    approximate_quantiles,
    interpolate,
    safe_divide,
    stable_std,
)
from riskloom.functions.vectors import unpivot_features
from riskloom.plans.distributions import (
    equal_width_bin,
    histogram,
    value_at,
    value_ranks,
)
from riskloom.plans.skew import limit_partitions
from riskloom.schema import LABEL, PAYMENT_FEATURES
from riskloom.sources.tables import drop_null_rows, create_local_df

HISTOGRAM_BINS = MappingProxyType({"amount": 30, "time_s": 48})
NUMERIC_COLUMNS = ("time_s", *PAYMENT_FEATURES, LABEL)
QUARTILES = MappingProxyType({"q1": 0.25, "median": 0.5, "q3": 0.75})


def class_summary(history: DataFrame) -> DataFrame:
    """Return amount statistics for normal, fraudulent and unlabelled rows, along with the overall fraud rate."""
    label = col(LABEL)
    class_name = (
        when(label == 0, "normal").when(label == 1, "fraud").otherwise("unlabelled")
    )
    class_stats = history.groupBy(class_name.alias("class_name")).agg(
        count("*").alias("n_rows"),
        avg("amount").alias("avg_amount"),
        stable_std("amount").alias("std_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    global_window = Window.partitionBy()
    total_rows = F.sum("n_rows").over(global_window)
    total_frauds = F.sum(
        when(col("class_name") == "fraud", col("n_rows")).otherwise(0)
    ).over(global_window)
    return class_stats.withColumns(
        {
            "total_rows": total_rows,
            "total_frauds": total_frauds,
            "fraud_rate": total_frauds / total_rows,
        }
    )


def fraud_quartiles(history: DataFrame, relative_error: float = 0.0001) -> DataFrame:
    """Return one row with the number of fraudulent amounts and their approximate quartiles."""
    quartiles = approximate_quantiles(
        "amount", list(QUARTILES.values()), relative_error
    )
    return limit_partitions(history.filter(col(LABEL) == 1)).agg(
        count("amount").alias("n_frauds"),
        *[quartiles[i].alias(name) for i, name in enumerate(QUARTILES)],
    )


def label_correlations(
    history: DataFrame, features: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Rank features by Pearson correlation with the label. The correlation is null if either column is constant."""
    pairs = unpivot_features(drop_null_rows(history, [LABEL]), features, LABEL)
    correlation = safe_divide(
        covar_samp("value", LABEL), stable_std("value") * stable_std(LABEL)
    )
    clipped = when(F.abs(correlation) > 1, signum(correlation)).otherwise(correlation)
    correlation_df = pairs.groupBy("feature_no").agg(
        count("*").alias("n_pairs"), clipped.alias("correlation")
    )
    feature_names = create_local_df(
        history.sparkSession, enumerate(features), "feature_no int, feature string"
    )
    rank_window = Window.orderBy(desc_nulls_last("correlation"), "feature")
    return feature_names.join(correlation_df, "feature_no", "left").select(
        "feature",
        zeroifnull("n_pairs").alias("n_pairs"),
        "correlation",
        row_number().over(rank_window).alias("rank_no"),
    )


def class_histograms(
    history: DataFrame, bins: Mapping[str, int] = HISTOGRAM_BINS
) -> DataFrame:
    """Count normal and fraudulent rows in shared equal-width bins for each feature in `bins`."""
    labelled = drop_null_rows(history, [LABEL])
    ranges = labelled.agg(
        *[array(F.min(name), F.max(name)).alias(name) for name in bins]
    ).first()

    def build_feature_struct(name: str) -> Column:
        low, high = (lit(bound).cast("double") for bound in ranges[name])
        fields = {
            "feature": lit(name),
            "bins": lit(bins[name]),
            "low": low,
            "high": high,
        }
        return struct(
            *[field.alias(key) for key, field in fields.items()],
            col(name).alias("value"),
        )

    values = drop_null_rows(
        labelled.select(LABEL, inline(array(*map(build_feature_struct, bins)))),
        ["value"],
    )
    low = col("low")
    high = col("high")
    n_bins = col("bins")
    counts = {
        "n_normal": count_if(col(LABEL) == 0),
        "n_fraud": count_if(col(LABEL) == 1),
    }
    bin_index = equal_width_bin(col("value"), low, high, n_bins)
    return histogram(
        values, ["feature", "bins", "low", "high"], bin_index, n_bins, counts
    ).select(
        "feature",
        "bin",
        (low + col("bin") * (high - low) / n_bins).alias("bin_low"),
        (low + (col("bin") + 1) * (high - low) / n_bins).alias("bin_high"),
        *counts,
    )


def boxplot(
    history: DataFrame, column: str = "amount", iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return exact quartiles, whiskers and the outlier count for each class, using Tukey's fences."""

    def compute_quantile(fraction: float) -> Column:
        rank = fraction * (col("n_total") - 1)
        lower = value_at(column, floor(rank))
        upper = value_at(column, ceil(rank))
        return interpolate(lower, upper, F.max(rank - floor(rank)))

    labelled = drop_null_rows(history, [LABEL, column]).select(LABEL, column)
    class_quartiles = (
        value_ranks(labelled, [LABEL], column, list(QUARTILES.values()))
        .groupBy(LABEL)
        .agg(
            *[
                compute_quantile(fraction).alias(name)
                for name, fraction in QUARTILES.items()
            ]
        )
    )
    margin = iqr_multiplier * (col("q3") - col("q1"))
    inlier_value = when(
        col(column).between(col("q1") - margin, col("q3") + margin), col(column)
    )
    return (
        labelled.join(broadcast(class_quartiles), LABEL)
        .groupBy(LABEL)
        .agg(
            count("*").alias("n_rows"),
            *[first(name).alias(name) for name in QUARTILES],
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            count_if(inlier_value.isNull()).alias("n_outliers"),
        )
    )


def means_by_class(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's mean for the normal and fraud classes."""

    def compute_class_means(name: str) -> Column:
        mean_normal, mean_fraud = (
            avg(when(col(LABEL) == label, col(name))) for label in (0, 1)
        )
        return struct(
            lit(name).alias("feature"),
            mean_normal.alias("mean_normal"),
            mean_fraud.alias("mean_fraud"),
        )

    return df.agg(array(*map(compute_class_means, features)).alias("means")).select(
        inline("means")
    )
