"""Feature attribution for logistic models. Input rows must contain all model features, with no nulls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    first,
    inline,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from riskloom.functions import draws
from riskloom.functions.stats import sum_columns, sigmoid
from riskloom.functions.vectors import feature_name, unpivot_features
from riskloom.ml.linear import LinearModel
from riskloom.operators.evaluation import roc_areas
from riskloom.policy import ALERT_THRESHOLD, DEFAULT_SEED
from riskloom.schema import LABEL, SCORE
from riskloom.sources.tables import create_local_df
from riskloom.workspace import cached

_ROWS_PER_PERMUTATION_GROUP = 16_384


def explain_alerts(
    df: DataFrame, model: LinearModel, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return each feature's contribution to each alert's log-odds, relative to the average row.

    These are the Shapley values of a linear model: together with `base_value` they sum to the alert's log-odds.
    """
    means = [
        mean or 0.0 for mean in df.agg(array(*map(avg, model.features))).first()[0]
    ]
    term_means = list(zip(model.terms, means, strict=True))
    base_value = model.intercept + sum(term.slope * mean for term, mean in term_means)
    # Negate contributions so that an ascending sort puts the largest first and breaks ties by feature name.
    negated_contribs = [
        struct(
            (term.slope * (mean - col(term.feature))).alias("pull"),
            lit(term.feature).alias("feature"),
        )
        for term, mean in term_means
    ]
    ranked = sort_array(
        array(*negated_contribs).cast("array<struct<pull: double, feature: string>>")
    )
    return (
        df.withColumn(SCORE, model.probability())
        .filter(col(SCORE) > threshold)
        .select("record_id", SCORE, posexplode(ranked).alias("position", "term"))
        .select(
            "record_id",
            "term.feature",
            SCORE,
            lit(base_value).alias("base_value"),
            (0.0 - col("term.pull")).alias("contribution"),
            (col("position") + 1).alias("rank_no"),
        )
    )


def permutation_importance(
    df: DataFrame, model: LinearModel, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the drop in exact ROC AUC when each feature's values are permuted across the labelled rows.

    Rows are randomly assigned to groups, and values are cyclically shifted by one row within each group. This is a
    true permutation, needs one shuffle for all features, and limits each window partition to a single group.
    """
    group_count = max(1, df.count() // _ROWS_PER_PERMUTATION_GROUP)
    # Permuting the leading zero is a no-op, which gives the baseline score.
    contributions = array(
        lit(0.0), *[term.slope * col(term.feature) for term in model.terms]
    )
    magnitudes = transform(contributions, lambda x: F.abs(x))
    grouped_df = df.select(
        LABEL,
        model.log_odds().alias("log_odds"),
        (array_position(magnitudes, array_max(magnitudes)) - 1).alias("strongest"),
        contributions.alias("own"),
        draws.choice("ring", seed, group_count, "row_id").alias("ring"),
        draws.shuffle_key("seat", seed, "row_id").alias("seat"),
    )
    window = Window.partitionBy("ring").orderBy("seat")
    permuted_df = grouped_df.withColumn(
        "borrowed", coalesce(lead("own").over(window), first("own").over(window))
    )

    def score_permuted(replacement: Column, position: Column) -> Column:
        """Score with one term replaced. Recompute the sum for the largest term to avoid catastrophic cancellation."""
        updated_terms = transform(
            "own", lambda x, i: when(i == position, replacement).otherwise(x)
        )
        recomputed = aggregate(
            updated_terms, lit(float(model.intercept)), lambda acc, x: acc + x
        )
        adjusted = col("log_odds") + (replacement - col("own")[position])
        return sigmoid(
            when(position == col("strongest"), recomputed).otherwise(adjusted)
        )

    scores = transform("borrowed", score_permuted)
    with cached(permuted_df.select(LABEL, scores.alias("scores"))) as scored_df:
        baseline_auc, *shuffled_aucs = roc_areas(scored_df, 1 + len(model.terms))

    auc_rows = [
        (feature, baseline_auc, auc)
        for feature, auc in zip(model.features, shuffled_aucs, strict=True)
    ]
    auc_df = create_local_df(
        df.sparkSession,
        auc_rows,
        "feature string, baseline_auc double, shuffled_auc double",
    )
    return auc_df.withColumn("importance", col("baseline_auc") - col("shuffled_auc"))


def partial_dependence(df: DataFrame, model: LinearModel, steps: int = 10) -> DataFrame:
    """Return the mean predicted probability at evenly spaced grid points across each feature's range."""
    # Sum the other terms instead of subtracting the feature's own, which would lose precision if it is very large.
    other_terms = [
        when(col("feature_no") != i, term.slope * col(term.feature)).otherwise(0.0)
        for i, term in enumerate(model.terms)
    ]
    unpivoted_df = unpivot_features(df, model.features, *model.features).select(
        "feature_no",
        "value",
        sum_columns([lit(model.intercept), *other_terms]).alias("without_feature"),
    )
    ranges_df = unpivoted_df.groupBy("feature_no").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    slope = lit([term.slope for term in model.terms]).cast("array<double>")[
        col("feature_no")
    ]

    def build_grid_point(index: int) -> Column:
        grid_value = col("low") + index * (col("high") - col("low")) / steps
        probability = sigmoid(col("without_feature") + slope * grid_value)
        return struct(
            lit(index).alias("grid_index"),
            grid_value.alias("grid_value"),
            avg(probability).alias("mean_probability"),
        )

    return (
        unpivoted_df.join(broadcast(ranges_df), "feature_no")
        .groupBy("feature_no", "low", "high")
        .agg(array(*map(build_grid_point, range(steps + 1))).alias("points"))
        .select(feature_name(model.features), inline("points"))
    )
