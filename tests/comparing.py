"""Test helpers for collecting rows, inspecting query plans and comparing Spark results against DuckDB."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook.model import RAW_SCHEMAS

# Make small tables behave like large ones: joins shuffle, and groups are split across several partitions.
# The time zone has daylight-saving gaps, which must not shift any order timestamp.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "America/New_York",
}


@contextmanager
def like_large_tables(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``LARGE_TABLE_SETTINGS`` to the session."""
    original_conf = {name: spark.conf.get(name) for name in LARGE_TABLE_SETTINGS}
    for name, value in LARGE_TABLE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_concurrently(**tasks: Callable[[], object]) -> dict[str, Future]:
    """Return a completed future for each task. Tasks run concurrently because each leaves most cores idle."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        return {name: pool.submit(task) for name, task in tasks.items()}


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in RAW_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(query).to_arrow_table()


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query and return its rows as tuples."""
    return list(
        zip(*(column.to_pylist() for column in run_sql(data_dir, query).columns))
    )


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that columns, types and rows match the DuckDB result, ignoring row order and float rounding error."""
    actual, expected = df.toArrow(), run_sql(data_dir, query)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        table.sort_by([(f.name, "ascending") for f in sort_fields])
        for table in (actual, expected)
    )
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual.to_pylist(), expected.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{len(mismatches)} rows differ, such as (found, wanted): {mismatches[:3]}"
            )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` has been collected, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no Python UDFs, joins without a join key or single-partition windows."""
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|NestedLoopJoin", get_physical_plan(df)
    )
    assert not re.search(
        r"Window \[.*\n.*Sort .*\n.*Exchange SinglePartition", get_physical_plan(df)
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples sorted in ascending order, nulls first."""
    collected = [tuple(row) for row in df.select(*(columns or "*")).collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )
