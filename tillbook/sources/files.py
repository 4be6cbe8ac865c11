"""Helpers for small control files on any file system configured in Spark (HDFS, object storage, local disk)."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

_SPARK_OUTPUT = re.compile(r"part-.+|\w+=.*|_temporary")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark resolves it, for libraries with a different default file system."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` unless ``path`` is missing, empty, or holds complete or partial Spark output.

    Writing a table overwrites its directory, so a mistyped path could otherwise delete unrelated files.
    """
    if exists(spark, f"{path}/_SUCCESS"):
        return
    for name in list_names(spark, path):
        if not _SPARK_OUTPUT.fullmatch(name):
            raise FileExistsError(
                f"Will not replace {path}: {name} is not part of an earlier table"
            )


def check_distinct_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if both paths resolve to the same directory, as the job would overwrite its own input."""
    if qualify_path(spark, source) == qualify_path(spark, target):
        raise ValueError(f"{target} is the input folder; choose another for the output")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a metadata-only fingerprint that changes when a file under ``paths`` is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    file_count, digest = files_df.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{file_count}:{digest}"
