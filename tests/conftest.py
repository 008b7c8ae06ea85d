"""Shared fixtures: the Spark session, the supplied datasets, and generated edge-case tables."""

import os
from pathlib import Path

import pytest

from riskloom.plans.skew import MIN_GROUP_ROWS_SETTING
from riskloom.session import build_session, session_settings
from riskloom.streaming.alerts import AlertSink
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # This time zone has a DST gap on 2025-03-09, within the test data, which exposes any time zone dependence.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("riskloom tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(folder)
    return str(folder)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def alert_sources(monkeypatch):
    """Stub out alert delivery and record the alerts' input file paths."""
    paths = []
    monkeypatch.setattr(
        AlertSink,
        "deliver",
        lambda self, alerts_df, batch_id: paths.extend(alerts_df.inputFiles()),
    )
    return paths


@pytest.fixture
def eager_splitting(spark):
    """Lower the skew threshold so that small tables exercise the hot-key splitting path."""
    with session_settings(spark, {MIN_GROUP_ROWS_SETTING: "20"}):
        yield
