"""Mix sources to target weights, using full copies plus Pareto order sampling (Rosén 1997) for the remainder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    nanvl,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillbook.llm.columns import unique_column_names
from tillbook.llm.lookups import salted_lookup_join
from tillbook.operators.joins import null_safe_join
from tillbook.operators.windows import row_number, running_sum, sliced_window
from tillbook.session import materialize


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin to the sources in code-point order, nulls last."""
    sources = materialize(docs.select(col(source_column).alias("source")).distinct())
    ranked = sliced_window(
        sources, [], [isnull("source"), "source"], place=row_number()
    )
    weight_index = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(weight) for weight in cycle])[weight_index].alias("weight")
    )


def compute_source_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Add ``target``: each source's share, by ``weight``, of ``budget`` times the total ``source_size``.

    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed by weight until no
    target exceeds its cap. If every weighted source is capped, the remaining budget is left unused.
    """
    sources = materialize(sources)
    cap = col("source_size") * max_copies
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (budget * total_size - capped_size) / uncapped_weight)
            <= scale
        ):
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * scale)
            )
        scale = next_scale


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget: float = 1.0,
    max_copies: int = 4,
    preference: Column | None = None,
    seed: int = 0,
    source_column: str = "source",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the number of times the row appears in the mix.

    ``weights`` has columns ``source, weight``; sources without a positive weight get no copies. Targets come from
    ``compute_source_targets``. Each document gets at least floor(target / source_size) copies. To fill the remainder,
    documents are ranked by random odds u / (1 - u) divided by their inclusion odds, and those ranked first get one
    extra copy. Inclusion odds are proportional to ``preference`` (uniform by default; null or zero ranks last). The
    sample's total ``size`` is fixed: it differs from the remainder by at most half a document. With a size of one per
    row, this is standard fixed-size sampling.

    The random value is a hash of seed, id and size, so results are deterministic under any partitioning. Tied rows,
    such as duplicates, are included or excluded together. Null is treated as its own source, a null or negative size
    counts as zero, and a source of size zero gets no copies. Only the ranks are sorted, using a sliced window;
    documents are then compared with a single cutoff per source.
    """
    size = greatest(size, lit(0)).cast("long")
    rank = _pareto_rank(
        xxhash64(lit(seed), id_column, size),
        lit(1.0) if preference is None else preference,
    )
    ranked = docs.select(
        col(source_column).alias("source"), rank.alias("rank"), size.alias("size")
    )
    ranks = materialize(
        ranked.groupBy("source", "rank").agg(
            F.sum("size").alias("size"), count("*").alias("rows")
        )
    )

    sources = ranks.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum("rows").alias("key_rows")
    )
    weighted = null_safe_join(
        sources,
        weights.groupBy("source").agg(F.max("weight").alias("weight")),
        ["source"],
        "left",
    )
    weighted = weighted.withColumn(
        "weight", greatest(col("weight").cast("double"), lit(0.0))
    )
    plans = compute_source_targets(weighted, budget, max_copies).withColumns(
        {
            "key": struct("source"),
            "whole": coalesce(floor(try_divide("target", "source_size")), lit(0)),
        }
    )

    (plan,) = unique_column_names(docs, "plan")
    plans = plans.join(_compute_rank_cutoffs(ranks, plans), "key", "left").select(
        "key",
        "key_rows",
        struct("source_size", "target", "whole", "cutoff").alias(plan),
    )
    joined = salted_lookup_join(
        docs, struct(col(source_column).alias("source")), plans, col(id_column)
    )
    copies = col(plan)["whole"] + when(rank <= col(plan)["cutoff"], 1).otherwise(0)
    columns = {
        "source_size": col(plan)["source_size"],
        "target": col(plan)["target"],
        "copies": copies.cast("int"),
    }
    return joined.withColumns(columns).drop(plan)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of the ``mix_sources`` output ``copies`` times, adding a zero-based ``copy`` index."""
    return mixed.filter(col("copies") > 0).withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )


def _pareto_rank(row_hash: Column, inclusion_odds: Column) -> Column:
    uniform = (shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52
    return (
        uniform
        / (1 - uniform)
        / greatest(nanvl(inclusion_odds.cast("double"), lit(0.0)), lit(1e-100))
    )


def _compute_rank_cutoffs(ranks: DataFrame, plans: DataFrame) -> DataFrame:
    """Return ``key, cutoff``: per source, the last rank that brings the sample size closer to the remaining target."""
    remainder = (col("target") - col("whole") * col("source_size")).alias("remainder")
    cumulative = sliced_window(
        ranks, ["source"], ["rank"], reached=running_sum(col("size"))
    )
    return (
        salted_lookup_join(
            cumulative,
            struct("source"),
            plans.select("key", "key_rows", remainder),
            col("rank"),
        )
        .filter(col("reached") - col("size") / 2 < col("remainder"))
        .groupBy(struct("source").alias("key"))
        .agg(F.max("rank").alias("cutoff"))
    )
