"""Incremental maintenance of an aggregate table from its keyed source table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook.session import cached
from tillbook.sources.versioned import VersionedTable


def refresh_summary(
    summary: VersionedTable,
    source: VersionedTable,
    compute_contributions: Callable[[DataFrame], DataFrame],
) -> None:
    """Refresh ``summary`` to the current version of ``source``, upserting only the groups affected by changed rows.

    ``compute_contributions`` maps source rows to the summary schema: the grouping key and additive measures. For each
    changed row, the old contribution is subtracted and the new one added, so an emptied group remains with zeros.

    The summary is committed with the source's version number. Each change is therefore applied exactly once, even if
    a refresh is repeated, skipped or interrupted.
    """
    summary_version = summary.version()
    source_version = source.version()
    if summary_version == source_version:
        return
    measure_cols = [name for name in summary.columns if name not in summary.key]

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*summary.key).agg(
            *(F.sum(name).alias(name) for name in measure_cols)
        )

    changed = source.changed_rows(since=summary_version) if summary_version else None
    if changed is None:
        summary.replace(
            sum_by_key(compute_contributions(source.read(source_version))),
            version=source_version,
        )
        return
    added = compute_contributions(changed)
    removed = compute_contributions(source.read(summary_version, changed)).withColumns(
        {name: -col(name) for name in measure_cols}
    )
    with cached(sum_by_key(added.unionByName(removed))) as deltas:
        summary.upsert(
            sum_by_key(summary.read(keys=deltas).unionByName(deltas)),
            version=source_version,
        )
