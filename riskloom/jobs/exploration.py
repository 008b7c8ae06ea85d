"""Profile the raw CSV export and write a report on dataset size, fraud rate and amounts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import exploration
from riskloom.sources.exports import (
    RAW_FIELDS,
    REJECTION_STATUSES,
    parse_raw_export,
    read_lines,
)
from riskloom.sources.files import Folder
from riskloom.sources.tables import publish_tables
from riskloom.workspace import staged

_REPORT_SECTIONS = {
    "class_summary": exploration.class_summary,
    "fraud_quartiles": exploration.fraud_quartiles,
    "histograms": exploration.class_histograms,
    "correlations": exploration.label_correlations,
    "boxplot": exploration.boxplot,
}


def explore_export(spark: SparkSession, csv_dir: str, report_dir: str) -> DataFrame:
    """Write `overview.json` and the report's five tables, and return the one of amounts per class."""
    with staged(
        parse_raw_export(read_lines(spark, csv_dir)).select("status", *RAW_FIELDS),
        "export",
    ) as parsed:
        history = parsed.filter("status = 'ok'").drop("status")
        status_counts = dict(parsed.groupBy("status").count().collect())
        overview = {
            "schema": dict(history.dtypes),
            "n_rows": status_counts.get("ok", 0),
            "n_columns": len(history.columns),
            "rejected_lines": {
                reason: status_counts.get(reason, 0) for reason in REJECTION_STATUSES
            },
        }
        Folder(spark, report_dir).write_json("overview.json", overview)
        tables = {
            name: partial(build, history) for name, build in _REPORT_SECTIONS.items()
        }
        return publish_tables(spark, tables, report_dir)["class_summary"]
