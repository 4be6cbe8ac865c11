"""A versioned, merge-on-read Parquet table with keyed upserts and atomic commits."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, max_by
from pyspark.sql.types import LongType, StructType

from tillbook.operators.joins import null_safe_join
from tillbook.session import persisted, create_literal_df
from tillbook.sources import files
from tillbook.sources.key_buckets import (
    Bucket,
    describe_buckets,
    compute_key_spans,
    find_overlapping_files,
)

# Commit kinds: the delta of one upsert, all deltas since the last snapshot compacted into one, or a full snapshot.
_CHANGES = "changes"
_FOLDED = "folded"
_FULL = "full"
_FINISHED, _LATEST = "_FINISHED", "_LATEST"

# Compaction rewrites the whole table only when deltas exceed this fraction of its size in bytes.
_COMPACTION_THRESHOLD = 0.2


class _Commit(NamedTuple):
    """Metadata for a committed directory, as stored in its marker file."""

    name: str
    version: int
    kind: str
    previous: str | None
    """The name of the preceding commit."""
    base: str | None
    """The name of the commit that this delta applies to."""
    buckets: list[Bucket] | None


@dataclass(frozen=True)
class VersionedTable:
    """A table that writes each version to a numbered directory under ``root`` and commits it with a marker file.

    A directory holds a full snapshot or a delta, and reads merge the deltas onto the latest snapshot.
    If a job fails mid-write, the previous version stays current. Concurrent writers are not supported.

    Read cost is independent of history length: a pointer file references the latest commit, and each commit its base.
    If the first key column is a long, all data except recent deltas is range-partitioned by key, so key lookups open
    only the relevant files. This class never deletes old directories; ``obsolete_folders`` lists them.
    """

    spark: SparkSession
    root: str
    schema: str
    key: Sequence[str]
    max_change_folders: int = 32

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        return next((commit.version for commit in self._history()), 0)

    def read(
        self,
        version: int | None = None,
        keys: DataFrame | None = None,
        match_nulls: bool = True,
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest). If ``keys`` is given, with either the first key column
        or all of them, return only matching rows. With ``match_nulls=False`` null keys never match, which avoids
        extra shuffles when the keys or the result are also grouped or joined on these columns.
        """
        commits = self._layers(version)
        if keys is not None:
            return self._newest(commits, keys, match_nulls)
        deltas = [commit for commit in commits if commit.kind != _FULL]
        if len(deltas) in (0, len(commits)):
            return self._newest(commits)
        unchanged = null_safe_join(
            self._newest(commits[-1:]),
            self._load(deltas).select(*self.key),
            self.key,
            "left_anti",
        )
        return unchanged.union(self._newest(deltas))

    def changed_rows(self, since: int) -> DataFrame | None:
        """Return the latest rows for keys upserted after version ``since``, or None if the table was replaced since."""
        newer_commits = list(
            takewhile(lambda commit: commit.version > since, self._history())
        )
        upserts = [commit for commit in newer_commits if commit.kind == _CHANGES]
        if {commit.version for commit in newer_commits} != {
            commit.version for commit in upserts
        }:
            return None
        return self._newest(upserts)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``, committing the next version or the given later ``version``."""
        self._write(df, self._next_version(version), _FULL, [])

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert the rows of ``df``, whose keys must be unique. Once too many deltas have accumulated, compact them
        into one directory to keep reads fast."""
        version = self._next_version(version)
        base_commits = self._layers(None)
        commits = [self._write(df, version, _CHANGES, base_commits), *base_commits]
        if len(commits) > self.max_change_folders:
            sizes = [
                files.get_total_bytes(self.spark, f"{self.root}/{commit.name}")
                for commit in commits
            ]
            if commits[-1].kind != _FULL or sum(
                sizes[:-1]
            ) > _COMPACTION_THRESHOLD * sum(sizes):
                self._write(self.read(), version, _FULL, [])
            else:
                self._write(self._newest(commits[:-1]), version, _FOLDED, commits[-1:])

    def obsolete_folders(self, min_version: int) -> list[str]:
        """List the directories that a retention job can delete without affecting ``min_version`` or later versions."""
        retained = {commit.name for commit in self._layers(min_version)}
        candidates = [
            name
            for name in files.list_names(self.spark, self.root)
            if "0" < name < f"{min_version:010d}"
        ]
        return [f"{self.root}/{name}" for name in candidates if name not in retained]

    def _history(self) -> Iterator[_Commit]:
        """Yield commits, newest first. List the directory only if the pointer file is missing or corrupt."""
        names = self._read_json(_LATEST) or reversed(
            files.list_names(self.spark, self.root)
        )
        commit = next(filter(None, map(self._finished, names)), None)
        while commit:
            yield commit
            commit = self._finished(commit.previous)

    def _layers(self, version: int | None) -> list[_Commit]:
        """Return the commits needed to reconstruct a version, newest first."""
        commits = []
        commit = next(
            (c for c in self._history() if version is None or c.version <= version),
            None,
        )
        while commit:
            commits.append(commit)
            if (commit := self._finished(commit.base)) is None and commits[-1].base:
                raise FileNotFoundError(
                    f"{self.root}/{commits[-1].base} is still needed but gone"
                )
        return commits

    def _finished(self, name: str | None) -> _Commit | None:
        marker = (
            self._read_json(f"{name}/{_FINISHED}")
            if name and name[0].isdigit()
            else None
        )
        return _Commit(**marker) if marker else None

    def _read_json(self, name: str) -> list | dict | None:
        """Parse a JSON metadata file, returning None if it is missing or truncated."""
        path = f"{self.root}/{name}"
        try:
            return (
                json.loads(files.read_text(self.spark, path))
                if files.exists(self.spark, path)
                else None
            )
        except json.JSONDecodeError:
            return None

    def _newest(
        self,
        commits: Sequence[_Commit],
        keys: DataFrame | None = None,
        match_nulls: bool = True,
    ) -> DataFrame:
        df = self._load(commits, keys)
        if keys is not None:
            join_keys = [name for name in self.key if name in keys.columns]
            join_args = keys.select(*join_keys), join_keys, "left_semi"
            df = null_safe_join(df, *join_args) if match_nulls else df.join(*join_args)
        if len(commits) > 1:
            latest_values = [
                max_by(name, "_version").alias(name)
                for name in df.columns
                if name not in self.key
            ]
            df = df.groupBy(*self.key).agg(*latest_values)
        return df.select(*self.columns)

    def _load(
        self, commits: Sequence[_Commit], keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the commits' rows with a ``_version`` column, pruning buckets that cannot contain any of ``keys``."""
        buckets = [bucket for commit in commits for bucket in commit.buckets or ()]
        spans = (
            compute_key_spans(keys, self._leading_key(), buckets)
            if buckets and keys is not None
            else None
        )
        dfs = []
        for commit in commits:
            file_names = (
                find_overlapping_files(commit.buckets, spans)
                if commit.buckets and spans is not None
                else [""]
            )
            if paths := [f"{self.root}/{commit.name}/{name}" for name in file_names]:
                df = self.spark.read.schema(self.schema).parquet(*paths)
                dfs.append(df.withColumn("_version", lit(commit.version)))
        return reduce(
            DataFrame.union,
            dfs or [create_literal_df(self.spark, [], f"{self.schema}, _version int")],
        )

    def _leading_key(self) -> Column:
        return coalesce(self.key[0], lit(-(2**63)))

    def _next_version(self, requested: int | None) -> int:
        current = self.version()
        if requested is not None and requested <= current:
            raise ValueError(f"{self.root} is already at version {current}")
        return requested or current + 1

    def _write(
        self, df: DataFrame, version: int, kind: str, base_commits: Sequence[_Commit]
    ) -> _Commit:
        """Write and commit ``df``. The pointer file is updated before the commit marker is written, so it also
        references the previous commit as a fallback."""
        name = f"{version:010d}-{kind}"
        schema = StructType.fromDDL(self.schema)
        buckets = None
        path, df = f"{self.root}/{name}", df.to(schema)
        if kind == _CHANGES or schema[self.key[0]].dataType != LongType():
            df.write.parquet(path, mode="overwrite")
        else:
            with persisted(df):
                df.repartitionByRange(*self.key).write.parquet(path, mode="overwrite")
            buckets = describe_buckets(
                self.spark.read.schema(schema).parquet(path), self._leading_key()
            )
        previous = next((commit.name for commit in self._history()), None)
        commit = _Commit(
            name,
            version,
            kind,
            previous,
            base_commits[0].name if base_commits else None,
            buckets,
        )
        files.write_text(
            self.spark, f"{self.root}/{_LATEST}", json.dumps([name, previous])
        )
        files.write_text(
            self.spark, f"{path}/{_FINISHED}", json.dumps(commit._asdict())
        )
        return commit
