"""Spark session configuration, caching and fault-tolerant checkpointing of intermediate results."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A cached plan retains the settings it was created with. These let it coalesce small partitions and split skewed ones,
# and report its uncompressed size, which is what a broadcast would hold in memory.
_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Preserve the hash partitioning of cached data so that joins on the same key avoid another shuffle.
PRESERVE_PARTITIONING_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "false"
}

# Target compressed bytes per small task, and the threshold at which Spark's table size estimate is treated as unknown.
_TASK_BYTES = 6 << 20
_UNKNOWN_BYTES = 1 << 40

_settings_lock = threading.RLock()

Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("tillbook").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings and restore the previous values on exit. Holds a lock, so keep the block short."""
    with _settings_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    with _settings_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tillbook-")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, for use when the caller gives no output path."""
    return f"{get_checkpoint_dir(spark)}/tillbook-{label}-{uuid.uuid4().hex}"


@contextmanager
def persisted(
    rows: DataFrame, settings: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Persist ``rows`` for the duration of the block so that all dependent plans share one computation.

    The cached plan runs with the given SQL ``settings``. An already persisted DataFrame is left unchanged.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield
        return
    with session_settings(rows.sparkSession, {**_CACHE_SETTINGS, **(settings or {})}):
        rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


@contextmanager
def cached(
    rows: DataFrame, settings: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of the block so that joins are planned with accurate size statistics."""
    with persisted(rows, settings):
        rows.count()
        yield rows


def materialize(
    rows: DataFrame, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared checkpoint directory, computing them only once.

    The DataFrame is cached first, so the result carries its actual size instead of an estimate.
    Downstream joins therefore broadcast it only if it really is small, and shuffle it otherwise.
    """
    get_checkpoint_dir(rows.sparkSession)
    with persisted(rows, settings):
        return rows.select("*").checkpoint()


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate a partition count that uses all cores and scales with the size of the source tables of ``rows``."""
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    min_partitions = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(
        [
            min_partitions,
            *(size // _TASK_BYTES for size in sizes if size < _UNKNOWN_BYTES),
        ]
    )


def materialize_in_small_partitions(rows: DataFrame) -> DataFrame:
    """Materialize ``rows``, scaling the partition count with the input size to keep each task small.

    Adaptive execution sizes partitions by compressed bytes, but narrow ID rows take twenty times that in a hash table.
    """
    num_partitions = max(
        estimate_partition_count(rows),
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_TASK_BYTES),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }
    return materialize(rows, settings)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], at_once: int = 4
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as job results, that can be read without a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    columns = list(zip(*rows)) or [[] for _ in schema]
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], names=schema.names), schema
    )
