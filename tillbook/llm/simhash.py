"""Near-duplicate document detection using 64-bit SimHash fingerprints (Charikar 2002)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, struct

from tillbook.llm.columns import document_key, empty_if_null, unique_column_names
from tillbook.llm.lookups import salted_lookup_join
from tillbook.llm.popcount_grid import find_spanning_edges
from tillbook.operators.graphs import connected_components
from tillbook.session import materialize

HASH_SEED = 42


def fingerprint(text: Column | str, shingle_size: int = 4) -> Column:
    """Return the SimHash of a text as a signed long, where each bit is the majority vote of its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace, and every occurrence of a shingle counts. A text with
    fewer than ``shingle_size`` words forms a single shingle. Null texts and texts without words hash to zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    return simhash(empty_if_null(text).cast("binary"))


def _simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_size, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(votes > len(hashes) // 2).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint``, ``component_id`` and ``component_size`` of each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Each connected component is
    identified by its smallest id, and its size is its row count. Texts without words are matched like any other text.
    Duplicate rows are preserved. Rows with null ids are included, but ``component_id`` is null only if every id in
    the component is null.
    """
    hashed = _compute_fingerprints(docs, shingle_size, id_column, text_column)
    grouped = salted_lookup_join(
        hashed,
        col("fingerprint"),
        _compute_components(hashed, max_distance),
        col("document"),
    )
    output_columns = (
        col("document.id").alias(id_column),
        "fingerprint",
        col("keeper.id").alias("component_id"),
    )
    return grouped.select(*output_columns, "component_size")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` component: the one with the smallest id, with all its columns.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    components = _compute_components(
        _compute_fingerprints(docs, shingle_size, id_column, text_column), max_distance
    )
    (key_column,) = unique_column_names(docs, "document")
    canonical_keys = components.select(col("keeper").alias(key_column)).distinct()
    distinct_docs = docs.withColumn(
        key_column, document_key(id_column, text_column)
    ).dropDuplicates([key_column])
    return distinct_docs.join(canonical_keys, key_column, "left_semi").drop(key_column)


def _compute_fingerprints(
    docs: DataFrame, shingle_size: int, id_column: str, text_column: str
) -> DataFrame:
    doc_key = document_key(id_column, text_column).alias("document")
    return materialize(
        docs.select(
            doc_key, fingerprint(text_column, shingle_size).alias("fingerprint")
        )
    )


def _compute_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``key``, ``key_rows``, ``keeper`` and ``component_size`` for each distinct fingerprint.

    ``keeper`` is the component's canonical document. Fingerprints are deduplicated before any join, so any number of
    identical fingerprints adds only one point to the search.
    """
    sort_key = struct(col("document.id").isNull().alias("nameless"), "document")
    nodes = materialize(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            count("*").alias("copies"), F.min(sort_key).alias("own_first")
        )
    )
    components = materialize(
        connected_components(find_spanning_edges(nodes.select("node"), max_distance))
    )
    members = nodes.join(components, "node")
    component_stats = members.groupBy(col("group_id").alias("key")).agg(
        count("*").alias("key_rows"),
        F.min("own_first").alias("first"),
        F.sum("copies").alias("size"),
    )
    connected_nodes = salted_lookup_join(
        members, col("group_id"), component_stats, col("node")
    )
    singletons = nodes.join(components, "node", "left_anti").select(
        "node", "copies", "own_first.document", "copies"
    )
    all_nodes = connected_nodes.select(
        "node", "copies", "first.document", "size"
    ).union(singletons)
    return all_nodes.toDF("key", "key_rows", "keeper", "component_size")
