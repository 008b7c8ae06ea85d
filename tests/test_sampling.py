"""Test stratified splitting and class rebalancing of labelled payments."""

import math

import numpy as np
import pytest

from riskloom.jobs.features import split_history
from riskloom.operators import sampling
from riskloom.queries import training
from riskloom.schema import COMPONENTS, LABEL, PAYMENT_FEATURES
from riskloom.sources.tables import read_table
from tests.support import (
    distance_matrix,
    to_indexed_pandas,
    read_history_pandas,
    create_table_df,
)


def test_undersampling_keeps_all_fraud_and_balances_classes(spark, any_dir):
    history = read_history_pandas(any_dir, [LABEL])
    sampled = to_indexed_pandas(training.undersample_majority(spark, any_dir), "row_id")
    fraud_ids = history.index[history[LABEL] == 1]
    assert sampled.index[sampled[LABEL] == 1].equals(fraud_ids)
    assert abs((sampled[LABEL] == 0).sum() - len(fraud_ids)) <= 4 * math.sqrt(
        len(fraud_ids)
    )
    assert sampled["amount"].equals(history.loc[sampled.index, "amount"])


@pytest.mark.usefixtures("eager_splitting")
def test_stratified_split_holds_out_20_percent_of_each_class(spark, any_dir):
    splits = to_indexed_pandas(training.stratified_split(spark, any_dir), "row_id")
    assert splits.index.equals(read_history_pandas(any_dir, [LABEL]).index)
    for _, class_rows in splits.groupby(LABEL):
        assert abs((class_rows["side"] == "test").sum() - len(class_rows) / 5) < 1
    assert np.allclose(
        splits["side_fraud_rate"], splits.groupby("side")[LABEL].transform("mean")
    )


def test_split_depends_on_seed_but_not_row_order(spark, awkward_dir, tmp_path):
    labelled_df = read_table(spark, awkward_dir, "card_history", [LABEL]).select(
        "row_id", LABEL
    )
    splits = to_indexed_pandas(split_history(labelled_df, tmp_path), "row_id")["side"]
    assert sorted(path.name for path in tmp_path.glob("sides/side=*")) == [
        "side=test",
        "side=train",
    ]
    assert splits.equals(
        to_indexed_pandas(
            sampling.stratified_split(labelled_df.repartition(5)), "row_id"
        )["side"]
    )
    assert not splits.equals(
        to_indexed_pandas(sampling.stratified_split(labelled_df, seed=1), "row_id")[
            "side"
        ]
    )


def test_stratified_folds_distribute_each_class_evenly(spark, awkward_dir):
    folds = to_indexed_pandas(
        sampling.stratified_folds(
            read_table(spark, awkward_dir, "card_history", [LABEL]), 3
        ),
        "row_id",
    )
    sizes = folds.groupby([LABEL, "fold"]).size().unstack()
    assert sizes.shape == (2, 3)
    assert np.ptp(sizes.to_numpy(), axis=1).max() <= 1


def test_smote_interpolates_between_parent_and_one_of_five_nearest_neighbours(
    spark, any_dir
):
    history = read_history_pandas(any_dir, [LABEL, *PAYMENT_FEATURES])
    frauds = history.loc[history[LABEL] == 1, list(PAYMENT_FEATURES)]
    samples_per_parent = (len(history) - len(frauds)) // len(frauds) - 1
    synthetic = to_indexed_pandas(
        training.smote_oversample(spark, any_dir), "parent_id", "copy_no"
    )
    assert list(synthetic.index) == [
        (parent, copy_no)
        for parent in frauds.index
        for copy_no in range(1, samples_per_parent + 1)
    ]

    parent, neighbour = (
        frauds.index.get_indexer(synthetic.reset_index()[name])
        for name in ("parent_id", "neighbour_id")
    )
    distances = distance_matrix(frauds[list(COMPONENTS)].to_numpy())
    values = frauds.to_numpy()
    assert (distances[parent, neighbour] <= np.sort(distances)[parent, 4]).mean() > 0.94
    interpolated = values[parent] + synthetic[["mix"]].to_numpy() * (
        values[neighbour] - values[parent]
    )
    assert np.allclose(synthetic[list(PAYMENT_FEATURES)], interpolated)
    assert np.allclose(
        np.quantile(synthetic["mix"], [0, 0.25, 0.5, 1]), [0, 0.25, 0.5, 1], atol=0.06
    )


@pytest.mark.parametrize("labels", [[], [0, 0, 0], [0, 0, 0, 1], [0, 0, 0, 1, 1]])
def test_smote_requires_two_frauds_and_class_imbalance(spark, labels):
    rows = [
        {"row_id": i, LABEL: label, **dict.fromkeys(PAYMENT_FEATURES, i / 2)}
        for i, label in enumerate(labels)
    ]
    assert sampling.synthetic_frauds(
        create_table_df(spark, "card_history", rows)
    ).isEmpty()
