"""Pack document pieces into fixed-capacity training sequences without splitting them further."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from tillbook.llm.packing_plan import Pattern, plan_patterns
from tillbook.operators.windows import row_number, sliced_window
from tillbook.session import materialize, create_literal_df


def pack_pieces(
    pieces: DataFrame, capacity: int, order_by: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``. Raises ``ValueError`` unless every ``length`` is from 1 to ``capacity``.

    Every row gets a unique position, including duplicates and rows with null ids, and each sequence is filled
    contiguously from offset zero. Pieces of equal length are assigned in ``order_by`` order; ties break arbitrarily.

    Only the length histogram is collected to the driver. The resulting plan maps the rank ranges of each length to
    sequences; its size depends only on the capacity, so it is broadcast. Pieces are ranked with a sliced window, so a
    heavily skewed length is spread across all tasks.
    """
    sort_keys = [col(name).alias(f"order_{i}") for i, name in enumerate(order_by)]
    rows = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"), "length", *sort_keys
        )
    )
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in rows.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        histogram[length] = count

    schema = "length long, first_rank long, last_rank long, each long, first_sequence long, first_offset long"
    placements = create_literal_df(
        pieces.sparkSession, _iter_placements(plan_patterns(histogram)), schema
    )
    ranked = sliced_window(rows, ["length"], rows.columns[2:], rank=row_number())
    assigned = ranked.join(broadcast(placements), "length").filter(
        expr("rank BETWEEN first_rank AND last_rank")
    )
    return assigned.select(
        "row.*",
        expr("first_sequence + (rank - first_rank) div each").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % each * length").alias("offset"),
    )


def _iter_placements(plan: Mapping[Pattern, int]) -> Iterator[tuple[int, ...]]:
    """Yield each length of each pattern with its rank range, pieces per sequence, and first sequence and offset."""
    assigned: Counter[int] = Counter()
    first_sequence = 0
    for pattern, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, count in Counter(pattern).items():
            yield length, assigned[length] + 1, assigned[
                length
            ] + count * num_sequences, count, first_sequence, offset
            assigned[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Build training rows ``sequence_id, ids, offsets, doc_ids`` from packed pieces with an ``ids`` column.

    ``offsets`` holds the start of each piece, for cross-document attention masking. No group exceeds the capacity.
    """
    part = struct("offset", col(id_column).alias("doc_id"), "ids")
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(part)).alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return grouped.select(
        "sequence_id",
        ids.alias("ids"),
        col("parts.offset").alias("offsets"),
        col("parts.doc_id").alias("doc_ids"),
    )
