"""Shared test helpers for building tables and comparing results with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlens import session
from orderlens.operators import cooccurrence, joins, quantiles
from orderlens.sources import tables
from orderlens.sources.tables import Table

ALL_TABLES = (
    *tables.SHOP_TABLES.values(),
    tables.ORDER_UPDATES,
    tables.CARRIER_QUOTES,
    tables.EXPORT_LINES,
)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force small tables through the large-data code paths.

    These are salted joins, multi-pass quantiles, basket splitting and shuffle joins.
    """
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "PROBE_FRACTION", 1.0)
        patch.setattr(quantiles, "MAX_VALUES_PER_TASK", 8)
        patch.setattr(cooccurrence, "BLOCK_ITEMS", 4)
        patch.setattr(session, "MAX_SUMMARY_ROWS", 10)
        for key, value in conf_overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in conf_overrides:
                spark.conf.unset(key)


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_distributed(operators_by_job: Mapping[str | None, set[str]]) -> None:
    """Assert that no executed plan contains a cross join, nested loop join or Python UDF."""
    forbidden = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")
    job_operators = [
        (job, name) for job, names in operators_by_job.items() for name in names
    ]
    assert not [
        (job, name)
        for job, name in job_operators
        if any(pattern in name for pattern in forbidden)
    ]


def at(text: str | None) -> datetime | None:
    """Parse an ISO timestamp, passing None through."""
    return text and datetime.fromisoformat(text)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def write_tables(
    folder: Path, rows_by_table: Mapping[Table, Sequence[Sequence[Any]]]
) -> str:
    """Write all shop tables to `folder`. Short rows are null-padded; omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            arrow_table(table, rows_by_table.get(table, [])), table.path(str(folder))
        )
    return str(folder)


def arrow_table(table: Table, rows: Sequence[Sequence[Any]]) -> pa.Table:
    """Build an Arrow table with the shop table's declared schema. Short rows are null-padded."""
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each shop table in `data_dir`."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        path = Path(table.path(data_dir))
        source = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table.name} AS FROM '{source}'")
    return connection


def assert_same_rows(actual: pa.Table, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that columns and rows match, ignoring row order and allowing a float tolerance."""
    assert actual.column_names == expected.columns
    floats_last_indices = sorted(
        range(actual.num_columns),
        key=lambda i: pa.types.is_floating(actual.schema.types[i]),
    )

    def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
        return sorted(
            rows, key=lambda row: _sort_key([row[i] for i in floats_last_indices])
        )

    actual_rows = sort_rows(
        list(zip(*(column.to_pylist() for column in actual.columns)))
    )
    expected_rows = sort_rows(expected.fetchall())
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(value: Any) -> tuple:
    if isinstance(value, (list, tuple)):
        return (True, tuple(map(_sort_key, value)))
    return (value is not None, round(value, 7) if isinstance(value, float) else value)


def _is_close(found: Any, wanted: Any) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
