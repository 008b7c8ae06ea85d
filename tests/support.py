"""Test helpers for building small tables and comparing results regardless of row order."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from riskloom.schema import TABLES
from riskloom.sources.tables import create_local_df

START = datetime(2025, 3, 3)


def at(**offset) -> datetime:
    """Return the timestamp at the given offset from `START`, the Monday on which the test data begins."""
    return START + timedelta(**offset)


def create_table_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with a standard table's schema, filling omitted columns with null."""
    columns = create_local_df(spark, [], TABLES[table_name]).columns
    return create_local_df(
        spark,
        [[row.get(column) for column in columns] for row in rows],
        TABLES[table_name],
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def read_arrow_table(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def read_history_pandas(data_dir: str, non_null_cols=()) -> pd.DataFrame:
    """Read `card_history` indexed by `row_id`, dropping rows with a null in any of `non_null_cols`."""
    return to_indexed_pandas(
        read_arrow_table(data_dir, "card_history"), "row_id"
    ).dropna(subset=list(non_null_cols))


def to_indexed_pandas(data: DataFrame | pa.Table, *key_cols: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame indexed and sorted by `key_cols`, which must form a unique key."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return (
        table.to_pandas().set_index(list(key_cols), verify_integrity=True).sort_index()
    )


def delete_last_commit(checkpoint_dir) -> None:
    """Simulate a streaming query that crashed after writing its last batch but before committing it."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def records(data: DataFrame | pa.Table, *order_by: str) -> list[dict]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()


def column(df: DataFrame, name: str, order_by: str) -> list:
    return [row[name] for row in records(df, order_by)]


def get_file_mtimes(directory) -> dict[str, int]:
    """Return the modification time of each non-hidden file under `directory`, keyed by relative path."""
    paths = (
        path
        for path in Path(directory).rglob("*")
        if path.is_file() and not path.name.startswith((".", "_"))
    )
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in paths}


def distance_matrix(points: np.ndarray) -> np.ndarray:
    """Return pairwise Euclidean distances, with the diagonal set to infinity."""
    distances = np.stack([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


def pairwise_roc_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of all fraud-normal pairs in which fraud scores higher; ties count as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-7,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def assert_within_rank_error(
    value: float, values, quantile: float, rank_error: float
) -> None:
    """Assert that `value` is in `values` and its relative rank is within `rank_error` of `quantile`."""
    sorted_values = sorted(values)
    min_rank = math.floor((quantile - rank_error) * len(sorted_values))
    max_rank = math.ceil((quantile + rank_error) * len(sorted_values))
    assert value in sorted_values[max(min_rank - 1, 0) : max_rank]


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[dict]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return records(table, *[field.name for field in sort_fields])


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    return actual == expected
