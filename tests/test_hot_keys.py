"""Tests that splitting a hot key spreads its rows across partitions without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    row_number,
    spark_partition_id,
    stddev_samp,
    zeroifnull,
)

from riskloom.functions import moments
from riskloom.plans.skew import find_split_points, salted_join
from riskloom.plans.timelines import (
    Extent,
    Timelines,
    running_count,
    running_max,
    running_sum,
)
from riskloom.plans.trailing import trailing_totals
from riskloom.session import session_settings
from riskloom.sources.tables import create_local_df
from tests.support import assert_same_rows, column, to_indexed_pandas

pytestmark = pytest.mark.usefixtures("eager_splitting")

ROWS = 6000
ORDER = ["time", "id"]


@pytest.fixture
def rows(spark):
    """Skewed data: key 0 has half the rows, mostly tied on time. A sixth of rows have null keys; some values are null."""
    return spark.range(ROWS, numPartitions=3).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id % 101 END AS key",
        "IF(id % 2 = 0 AND id % 3 > 0, 500, pmod(hash(id), 1000)) AS time",
        "IF(id % 7 = 0, NULL, 1e6 + pmod(hash(id, 1), 100) / 8) AS value",
    )


def reference_window():
    return Window.partitionBy("key").orderBy(*ORDER)


def max_partition_size(df) -> int:
    return (
        to_indexed_pandas(df.withColumn("task", spark_partition_id()), "id")["task"]
        .value_counts()
        .max()
    )


def test_lookback_window_spans_split_points(rows):
    def add_rolling_sum(df, window):
        return df.withColumn("recent", F.sum("value").over(window.rowsBetween(-40, -1)))

    timelines = Timelines.of(rows, ["key"], ORDER, depth=40).look_back(
        add_rolling_sum, reads=["value"]
    )
    assert timelines.cuts is not None
    assert_same_rows(timelines.rows, add_rolling_sum(rows, reference_window()))


def test_running_aggregates_carry_across_split_points(rows):
    aggregates = {
        "earlier": running_count(Extent.BEFORE_ROW),
        "peak": running_max("value"),
        "whole": running_sum("value", Extent.WHOLE_KEY),
    }
    expected_columns = {
        "earlier": (row_number().over(reference_window()) - 1).cast("long"),
        "peak": F.max("value").over(reference_window()),
        "whole": F.sum("value").over(Window.partitionBy("key")),
    }
    split_df = Timelines.of(rows, ["key"], ORDER).running(aggregates).rows
    assert_same_rows(split_df, rows.withColumns(expected_columns))
    assert max_partition_size(split_df) < ROWS / 4


@pytest.mark.parametrize("extent", [Extent.BEFORE_ROW, Extent.THROUGH_ROW])
def test_tied_rows_share_running_total_across_split_points(rows, extent):
    range_window = (
        Window.partitionBy("key")
        .orderBy("time")
        .rangeBetween(Window.unboundedPreceding, extent.value)
    )
    split_df = (
        Timelines.of(rows, ["key"], ORDER)
        .running_with_ties({"total": running_sum("value", extent)})
        .rows
    )
    assert_same_rows(
        split_df,
        rows.withColumn("total", zeroifnull(F.sum("value").over(range_window))),
    )
    assert max_partition_size(split_df) < ROWS / 4


def test_stddev_with_large_mean_is_numerically_stable_across_split_points(rows):
    split_df = Timelines.of(rows, ["key"], ORDER).prior_moments("prior", "value").rows
    expected_stddev = stddev_samp("value").over(
        reference_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    stddev_df = split_df.select("id", moments.sample_std(col("prior")).alias("std"))
    assert_same_rows(stddev_df, rows.select("id", expected_stddev.alias("std")))


def test_hundreds_of_split_points_do_not_change_result(spark):
    df = spark.range(12_000).selectExpr(
        "id", "0 AS key", "pmod(hash(id), 5000) AS time"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        timelines = Timelines.of(df, ["key"], ORDER)
    assert len(timelines.cuts.positions) > 500
    expected_df = df.withColumn(
        "n", count("*").over(Window.partitionBy("key").orderBy("time"))
    )
    assert_same_rows(
        timelines.running_with_ties({"n": running_count()}).rows, expected_df
    )


def test_uniformly_distributed_keys_are_not_split(spark):
    assert (
        find_split_points(spark.range(ROWS).selectExpr("id % 1000 AS key"), ["key"])
        is None
    )


@pytest.mark.parametrize("how", ["left", "inner", "anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = rows.where("key < 50").groupBy("key").count()
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, no_broadcast_or_aqe):
        salted_df = salted_join(rows, lookup_df, ["key"], "id", how)
        assert_same_rows(salted_df, rows.join(lookup_df, "key", how))
        assert max_partition_size(salted_df) < ROWS / 3


def test_extreme_amount_causes_no_precision_loss_in_later_windows(spark):
    amounts = [
        9e14,
        0.01,
        0.004,
        0.02,
        1e30,
        2e9,
        -1e40,
        1e18,
        1.7e308,
        5e-324,
        0.0,
        -0.1,
    ]
    payments = [
        (1, record_id, 100 * record_id, amount)
        for record_id, amount in enumerate(amounts)
    ]
    df = create_local_df(
        spark, payments, "user_id int, record_id bigint, event_us bigint, amount double"
    )
    totals_df = trailing_totals(df, ["user_id"], {"short": 10}, cuts=None)
    assert column(totals_df, "amount_short", "record_id") == amounts
