"""Helpers for comparing job output with reference SQL run in DuckDB, or with expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tillmark.expected import load_expected_sql
from tillmark.session import session_settings
from tillmark.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )
    return connection


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, without truncating scan metadata."""
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of ``df``."""
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


def table_to_rows(table: DataFrame | pa.Table) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order. Floats are compared with a tolerance; NaN equals NaN."""
    actual, expected = (
        sorted(
            table_to_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        is_equal = found == wanted or (
            len(found) == len(wanted) and all(map(_values_equal, found, wanted))
        )
        assert is_equal, f"found {found!r:.400}, expected {wanted!r:.400}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, job, data_dir: str) -> None:
    """Assert that column names, types and rows match the output of the reference SQL for ``job``."""
    actual = result_df.toArrow()
    expected = pa.table(connect_duckdb(data_dir).sql(load_expected_sql(job)))
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert_rows_equal(table_to_rows(actual), table_to_rows(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple[str, str]:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
