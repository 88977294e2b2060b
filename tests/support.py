"""Test helpers for writing small input datasets and comparing rows."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from billweave.sources.commits import Commit
from billweave.sources.schemas import TABLE_SCHEMAS

NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


def crash_before_publishing():
    """Return a context manager that crashes a load after it writes its tables but before it publishes them."""
    return patch.object(Commit, "publish", side_effect=SimulatedCrash)


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls. ``schema`` is a DDL string or an input table name."""
    columns = [
        column.split() for column in TABLE_SCHEMAS.get(schema, schema).split(",")
    ]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame using ``create_arrow_table``."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_inputs(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables as Parquet and return the directory. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.sql(query)
        return result.columns, result.fetchall()


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query with ``run_sql`` and return only the rows."""
    return run_sql(data_dir, query)[1]


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point rounding error."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    if len(actual_rows) != len(expected_rows):
        count_diff = Counter(map(_sort_key, actual_rows))
        count_diff.subtract(map(_sort_key, expected_rows))
        mismatches = [(key, count) for key, count in count_diff.items() if count]
        raise AssertionError(
            f"{len(actual_rows)} rows instead of {len(expected_rows)}: {mismatches[:5]}"
        )
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} instead of {other}"


def get_executed_plan(df: DataFrame) -> str:
    """Return the final physical plan chosen by adaptive query execution for an already collected DataFrame."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_and_get_plan(df: DataFrame) -> str:
    """Collect a DataFrame and return its plan from ``get_executed_plan``."""
    df.collect()
    return get_executed_plan(df)


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> tuple:
    exact_parts = [
        "double" if isinstance(value, float) else repr(value) for value in row
    ]
    return (
        *exact_parts,
        *[f"{round(value, 7) + 0.0:.8e}" for value in row if isinstance(value, float)],
    )


def _values_match(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
