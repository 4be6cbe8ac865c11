"""Every entry point with a reference SQL statement must match its results exactly and use scalable query plans."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, nullcontext

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from tests.comparing import assert_matches_sql, assert_scalable, like_large_tables
from tillbook import queries

MODULES = [
    importlib.import_module(f"tillbook.queries.{name}")
    for _, name, _ in pkgutil.iter_modules(queries.__path__)
]

QUERIES_WITH_SQL = {
    name: (function, getattr(module, f"{name.upper()}_SQL"))
    for module in MODULES
    for name, function in vars(module).items()
    if getattr(function, "__module__", None) == module.__name__
    and hasattr(module, f"{name.upper()}_SQL")
}


@contextmanager
def checked_plans() -> Iterator[None]:
    """Patch DataFrame to assert that each plan is scalable before it is checkpointed, written or collected."""

    def with_plan_check(action: Callable) -> Callable:
        def wrapper(df: DataFrame):
            assert_scalable(df)
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(DataFrame, name, with_plan_check(getattr(DataFrame, name)))
        patch.setattr(
            DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
        )
        yield


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def comparisons(
    request: pytest.FixtureRequest, spark: SparkSession
) -> dict[str, Future]:
    """Compare each selected query with its reference SQL on one dataset and return the futures by query name.

    The comparisons run concurrently because a single query leaves most cores idle.
    """
    data_dir = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(query: Callable, reference_sql: str) -> None:
        assert_matches_sql(query(spark, data_dir), data_dir, reference_sql)

    settings = like_large_tables(spark) if request.param == "odd_dir" else nullcontext()
    with settings, checked_plans(), ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare, *QUERIES_WITH_SQL[name])
            for name in sorted(selected)
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
