"""Tests that run jobs through the CLI. The salt and key are dummy test values."""

import json
from datetime import datetime

import pytest

from riskloom import queries
from riskloom.cli import main
from riskloom.ml.registry import ModelRegistry
from riskloom.queries import behaviour_sql, serving_sql, streams_sql
from riskloom.queries.inputs import BASELINE_END, HISTORY_START
from riskloom.sources.exports import write_history_csv, write_lines
from riskloom.sources.tables import read_table, table_path
from riskloom.streaming.profiles import profile_table
from tests.support import assert_same_rows, get_file_mtimes, run_sql, create_table_df

pytestmark = pytest.mark.usefixtures("spark")


def run(*args: str, **options: object) -> None:
    main(
        [
            *args,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def entries(directory) -> set[str]:
    return {path.name for path in directory.iterdir() if not path.name.startswith(".")}


def streaming_options(data_dir: str, work_dir) -> dict[str, object]:
    return {
        "replay": table_path(data_dir, "topic_messages"),
        "progress": work_dir / "progress",
        "output": work_dir / "out",
    }


def test_explores_and_ingests_raw_files(spark, awkward_dir, tmp_path):
    raw_dir = f"{tmp_path}/raw"
    report_dir = tmp_path / "report"
    write_lines(read_table(spark, awkward_dir, "history_lines"), raw_dir)
    run("explore", input=raw_dir, report=report_dir)
    run("ingest", input=raw_dir, output=tmp_path)

    overview = json.loads((report_dir / "overview.json").read_text())
    assert entries(report_dir) > {
        "class_summary",
        "fraud_quartiles",
        "histograms",
        "correlations",
        "boxplot",
    }
    assert (overview["n_rows"], overview["n_columns"]) == (
        spark.read.parquet(f"{tmp_path}/history").count(),
        31,
    )
    assert (
        sum(overview["rejected_lines"].values())
        == spark.read.parquet(f"{tmp_path}/quarantine").count()
    )


def test_features_rerun_overwrites_table_without_losing_rows(
    spark, awkward_dir, tmp_path
):
    history_df = read_table(spark, awkward_dir, "card_history")
    write_history_csv(history_df, f"{tmp_path}/csv")
    run(
        "features",
        input=table_path(awkward_dir, "card_history"),
        format="parquet",
        output=tmp_path,
    )
    run("features", input=tmp_path / "csv", output=tmp_path)
    output_df = spark.read.parquet(f"{tmp_path}/features", f"{tmp_path}/set_aside")
    assert_same_rows(output_df.select(*history_df.columns), history_df)
    assert spark.read.parquet(f"{tmp_path}/feature_means").count() == 9


def test_dashboard_shows_alerts_from_captured_transactions(spark, tiny_dir, tmp_path):
    def count_dashboard_alerts():
        run(
            "dashboard",
            input=tiny_dir,
            log=tmp_path / "alert_log",
            output=tmp_path / "screen",
        )
        return spark.read.parquet(f"{tmp_path}/screen/logged_alerts").count()

    assert count_dashboard_alerts() == 0
    run("capture", data=tiny_dir, output=tmp_path)
    source = {
        "replay": tmp_path / "messages",
        "format": "json",
        "model": table_path(tiny_dir, "saved_models"),
    }
    run(
        "warn",
        **source,
        threshold=0.01,
        progress=tmp_path / "progress",
        output=tmp_path,
    )
    assert count_dashboard_alerts() == 10
    assert entries(tmp_path / "screen") > {
        "headline",
        "flow",
        "risk_histogram",
        "alert_table",
        "quality_cards",
    }


def test_profiles_update_incrementally_from_new_files(spark, tiny_dir, tmp_path):
    transactions_df = read_table(spark, tiny_dir, "card_txns")
    for batch_filter in ("received_at < '2025-03-12'", "received_at >= '2025-03-12'"):
        transactions_df.filter(batch_filter).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        run(
            "follow",
            "profiles",
            input=tmp_path / "inbox",
            progress=tmp_path,
            output=tmp_path / "profiles",
        )
    assert_same_rows(
        profile_table(f"{tmp_path}/profiles").read(spark),
        run_sql(tiny_dir, streams_sql.USER_PROFILES),
    )


def test_finished_flag_flushes_final_windows(spark, tiny_dir, tmp_path):
    read_table(spark, tiny_dir, "card_txns").write.parquet(f"{tmp_path}/in")
    run(
        "follow",
        "sliding-velocity",
        "--finished",
        input=tmp_path / "in",
        progress=tmp_path,
        output=tmp_path / "out",
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        run_sql(tiny_dir, streams_sql.SLIDING_WINDOWS),
    )


def test_warns_when_watermark_drops_late_rows(spark, tmp_path, caplog):
    def send_payment_and_check_warning(hour: int) -> bool:
        timestamp = datetime(2025, 3, 4, hour)
        payment = {
            "record_id": hour,
            "amount": 1.0,
            "event_time": timestamp,
            "received_at": timestamp,
        }
        create_table_df(spark, "card_txns", [payment]).write.mode("append").parquet(
            f"{tmp_path}/in"
        )
        run(
            "follow",
            "percentiles",
            input=tmp_path / "in",
            progress=tmp_path,
            output=tmp_path / "out",
        )
        return "dropped rows behind the watermark" in caplog.text

    assert [send_payment_and_check_warning(hour) for hour in (10, 15, 11)] == [
        False,
        False,
        True,
    ]


def test_detect_refreshes_dashboard(spark, tiny_dir, tmp_path):
    model_path = table_path(tiny_dir, "saved_models")
    dashboard_dir = tmp_path / "screen"
    run(
        "detect",
        **streaming_options(tiny_dir, tmp_path),
        model=model_path,
        screen=dashboard_dir,
        console_limit=1,
    )
    processed_count = sum(
        spark.read.parquet(f"{tmp_path}/out/{name}").count()
        for name in ("scores", "set_aside")
    )
    assert processed_count == read_table(spark, tiny_dir, "topic_messages").count()
    assert get_file_mtimes(dashboard_dir)


def test_track_quality_reads_reports_directory(spark, tiny_dir, tmp_path, capsys):
    read_table(spark, tiny_dir, "message_outcomes").write.parquet(f"{tmp_path}/reports")
    model_path = table_path(tiny_dir, "saved_models")
    run(
        "track-quality",
        **streaming_options(tiny_dir, tmp_path),
        model=model_path,
        reports=tmp_path / "reports",
    )
    assert (
        str(max(run_sql(tiny_dir, serving_sql.DAILY_QUALITY)["event_date"].to_pylist()))
        in capsys.readouterr().out
    )


def test_trains_and_serves_profile_model(spark, awkward_dir, tmp_path):
    read_table(spark, awkward_dir, "card_txns").write.parquet(f"{tmp_path}/in")
    run(
        "train-profiles",
        history=table_path(awkward_dir, "card_history"),
        model=tmp_path / "model",
    )
    run(
        "serve-profiles",
        input=tmp_path / "in",
        model=tmp_path / "model",
        progress=tmp_path,
        output=tmp_path / "out",
    )
    expected = run_sql(awkward_dir, serving_sql.PROFILE_FEATURES)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/scores").select(expected.column_names),
        expected,
    )


def test_decide_uses_registry_written_by_retraining(spark, tiny_dir, tmp_path):
    registry_dir = f"{tmp_path}/registry"
    run(
        "retrain-on-alerts",
        data=tiny_dir,
        registry=registry_dir,
        baseline_end=BASELINE_END,
        history_start=HISTORY_START,
    )
    ModelRegistry(spark, registry_dir).promote(
        1, threshold=0.0, live_from=HISTORY_START
    )
    run("decide", **streaming_options(tiny_dir, tmp_path), registry=registry_dir)
    assert entries(tmp_path / "out") > {"alerts", "alert_log"}


def test_rollback_restores_previous_model_version(spark, tiny_dir, tmp_path, capsys):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.adopt(read_table(spark, tiny_dir, "saved_models"))
    for version in (1, 2):
        registry.promote(version)
    run("roll-back", registry=tmp_path)
    assert "Version 1 is live" in capsys.readouterr().out


def test_secrets_are_read_from_files_and_never_written(awkward_dir, tmp_path):
    secret_file = tmp_path / "secret"
    output_dir = tmp_path / "out"
    secret_file.write_bytes(b"0123456789abcdefghijklmnopqrstuv")
    run("pseudonymize", data=awkward_dir, output=output_dir, salt_file=secret_file)
    run("encrypt", data=awkward_dir, output=output_dir, key_file=secret_file)
    assert entries(output_dir) == {"export", "cardholders"}
    assert not any(
        secret_file.read_bytes() in (output_dir / name).read_bytes()
        for name in get_file_mtimes(output_dir)
    )


def test_runs_predefined_query_by_name(spark, tiny_dir, tmp_path):
    run("query", "burst_attacks", data=tiny_dir, output=tmp_path)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/burst_attacks"),
        run_sql(tiny_dir, behaviour_sql.BURSTS),
    )
    assert all(query.__doc__ for query in queries.catalogue().values())
