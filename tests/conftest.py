"""Shared fixtures for the Spark session and the test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import shops
from tests.comparing import like_large_tables
from tillbook.session import build_session
from tillbook.sources import files

# The suite runs thousands of tiny jobs, so the optimising JIT compiler and detailed plan output are not worth the cost.
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with like_large_tables(spark):
        yield


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample delivery {name}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_dataset(
        tmp_path_factory.mktemp("odd"), shops.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def failing_write(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[..., AbstractContextManager]:
    """Provide a context manager that makes writes to the versioned table in the named directory fail at commit time:
    just before the commit marker is written, or just after it if ``after_finishing`` is set.
    """

    @contextmanager
    def inject_failure(folder: str, after_finishing: bool = False) -> Iterator[None]:
        original_write_text = files.write_text

        def failing_write_text(spark: SparkSession, path: str, text: str) -> None:
            should_fail = Path(path).parent.parent.name == folder
            if after_finishing or not should_fail:
                original_write_text(spark, path, text)
            if should_fail:
                raise OSError("made-up failure")

        with monkeypatch.context() as patcher:
            patcher.setattr(files, "write_text", failing_write_text)
            yield

    return inject_failure
