"""Helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loglens.session import configured

NOON = datetime(2024, 1, 1, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from ``rows`` and a Spark DDL schema string."""
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a small DataFrame from ``rows`` and a Spark DDL schema string."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, ignoring floats because their last digits may differ."""

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, without truncating metadata."""
    conf = {"spark.sql.maxMetadataStringLength": "9999"}
    with configured(df.sparkSession, conf), redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def run_duckdb_query(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run ``query`` in DuckDB, with the datasets in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection.sql(query)


def count_rows(data_dir: str, relation: str) -> int:
    """Return the row count of a DuckDB table or subquery."""
    return run_duckdb_query(data_dir, f"SELECT count(*) FROM {relation}").fetchall()[0][
        0
    ]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert rows match in any order: floats to nine significant digits, other values exactly."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> int:
    """Assert ``df`` matches a DuckDB query's column names, types and rows; return the row count."""
    expected = run_duckdb_query(data_dir, query).to_arrow_table()
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
    return actual.num_rows


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted
