"""Helpers for building small test inputs and comparing DataFrames."""

import math
from datetime import timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from candlewick import settings
from candlewick.operators.prices import parse_prices
from candlewick.operators.returns import daily_returns
from tests import markets

# Force the large-table code paths (hot key handling, no broadcast) on small inputs.
LARGE_TABLE_STRATEGIES = {
    settings.HOT_KEY_MIN_ROWS.key: 3,
    settings.BROADCAST_MAX_BYTES.key: 0,
}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "INTEGER[]": "array<int>",
    "DOUBLE[]": "array<double>",
}


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(markets.arrow_table(name, rows))


def make_raw_bars(spark: SparkSession, *lines: str, first_id: int = 1) -> DataFrame:
    """Landed bars from ``date,open,high,low,close,volume,ticker`` lines, loaded in id order."""
    rows = [
        (bar_id, *line.split(","), markets.NEW_YEAR + timedelta(hours=bar_id))
        for bar_id, line in enumerate(lines, first_id)
    ]
    return table(spark, "price_bars", rows)


def make_returns(spark: SparkSession, *lines: str) -> DataFrame:
    return daily_returns(parse_prices(make_raw_bars(spark, *lines)))


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _approx_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_approx_equal, left, right))
    return left == right


def _sort_key(row) -> tuple:
    """Sort by exact values first so floating-point error cannot reorder rows with distinct keys."""
    exact_values = [
        repr(v) for v in row if v is not None and not isinstance(v, (float, list))
    ]
    return (
        exact_values,
        [v is None for v in row],
        [v for v in row if isinstance(v, float)],
    )


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that the rows match in any order, with a tolerance of 1e-9 for doubles."""
    left, right = (
        sorted(rows.collect() if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(left) == len(right)
    assert [
        (tuple(a), tuple(b)) for a, b in zip(left, right) if not _approx_equal(a, b)
    ][:3] == []


def run_duckdb_query(
    sql: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema, in Spark ``dtypes`` format, and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        schema = connection.sql(f"DESCRIBE {sql}").fetchall()
        dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in schema
        ]
        return dtypes, connection.sql(sql).fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_duckdb_query(sql, data_dir)
    assert actual.dtypes == expected_dtypes
    assert_same_rows(actual, expected_rows)
