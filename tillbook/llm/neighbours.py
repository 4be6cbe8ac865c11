"""Approximate nearest neighbours by inner product, with multi-probe p-stable hashing and exact reranking."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    isnull,
    lit,
    nullif,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tillbook.llm.lookups import salted_lookup_join
from tillbook.llm.multiprobe import LshTables, tune_tables
from tillbook.llm.vector_shards import brute_force_search, search_tables
from tillbook.session import materialize, create_literal_df

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for tuning the index to the cheapest configuration that reaches ``recall``. Tuning uses a bounded
    sample: the true neighbours, among all rows, of ``sample_queries`` queries, plus ``sample_vectors`` vectors.
    """

    recall: float = 0.96
    tables: int = 4
    max_probes: int = 512
    sample_queries: int = 200
    sample_vectors: int = 2_000


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexSettings = IndexSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's approximate top ``k`` neighbours by inner product.

    Scores are computed in double precision. The row with the query's own id is excluded, and ties go to the smaller
    id. Queries with too few LSH results fall back to exhaustive search, so each query gets ``k`` neighbours, or all
    candidates if there are fewer.

    Rows are dropped if their id is null, or their vector is null, zero, or has a null or non-finite component.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector.
    """
    # Store and shuffle floats as they are, at half the size of doubles, and only upcast them for arithmetic.
    all_float = all(
        df.select(vector_column).dtypes[0][1] == "array<float>"
        for df in (corpus, queries)
    )
    element_type = "float" if all_float else "double"
    vectors, query_vectors = (
        materialize(_select_valid_vectors(df, id_column, vector_column, element_type))
        for df in (corpus, queries)
    )
    if vectors.isEmpty() or query_vectors.isEmpty():
        return create_literal_df(corpus.sparkSession, [], _RESULT_SCHEMA)
    dimensions = vectors.union(query_vectors).agg(F.max(F.size("vector"))).first()[0]
    max_norm = math.sqrt(vectors.agg(F.max(_squared_norm())).first()[0])
    padding = array_repeat(lit(0).cast(element_type), dimensions - F.size("vector"))
    vectors, query_vectors = (
        df.withColumn("vector", concat("vector", padding))
        for df in (vectors, query_vectors)
    )

    # Search for k + 1 neighbours, since a query may match its own row. Duplicate vectors always tie, so only the
    # first k + 1 can appear in any result. Duplicate queries share one search.
    search_k = k + 1
    vectors = materialize(_limit_rows_per_key(vectors, "vector", "id", search_k))
    unique_queries = materialize(
        query_vectors.groupBy("vector").agg(
            F.min("id").alias("id"), count("*").alias("key_rows")
        )
    )
    num_vectors = vectors.count()

    def search(query_df: DataFrame, tables: LshTables) -> DataFrame:
        hits = search_tables(
            vectors, num_vectors, query_df.select("id", "vector"), tables, search_k
        )
        sorted_hits = sort_array(
            collect_list(struct(-col("score"), "id", "score"))
        ).alias("found")
        return materialize(hits.groupBy(col("query").alias("id")).agg(sorted_hits))

    tables = _tune_index(
        unique_queries, vectors, num_vectors, search_k, max_norm, settings
    )
    results = search(unique_queries, tables).filter(
        F.size("found") == min(search_k, num_vectors)
    )
    fallback_queries = materialize(unique_queries.join(results, "id", "left_anti"))
    if not fallback_queries.isEmpty():
        single_bucket = LshTables.draw(dimensions, max_norm, 1, 0, 1.0, 1)
        results = results.union(search(fallback_queries, single_bucket))

    lookup = unique_queries.join(results, "id").select(
        col("vector").alias("key"), "key_rows", "found"
    )
    top_k = F.slice(F.filter("found", lambda hit: hit["id"] != col("id")), 1, k)
    exploded = salted_lookup_join(
        query_vectors, col("vector"), lookup, col("id")
    ).select("id", posexplode(top_k))
    return exploded.select("id", col("pos") + 1, "col.id", "col.score").toDF(
        "query_id", "rank", "vec_id", "score"
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, element_type: str
) -> DataFrame:
    typed = df.select(
        col(id_column).cast("long"), col(vector_column).cast(f"array<{element_type}>")
    )
    # A null component makes the sum null, and Spark orders NaN above infinity.
    is_valid = col("id").isNotNull() & (nullif(_squared_norm(), lit(0.0)) < math.inf)
    return _limit_rows_per_key(
        typed.toDF("id", "vector").filter(is_valid), "id", "vector", 1
    )


def _squared_norm() -> Column:
    return aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _limit_rows_per_key(
    df: DataFrame, key: str, order_by: str, limit: int
) -> DataFrame:
    """Keep the first ``limit`` rows per key. Key hashes are counted first, so only oversized groups are shuffled."""
    key_hash = xxhash64(key)
    key_counts = df.groupBy(key_hash.alias("key")).agg(
        count("*").alias("key_rows"), lit(True).alias("full")
    )
    flagged = salted_lookup_join(
        df, key_hash, key_counts.filter(col("key_rows") > limit), col(order_by)
    )
    row_num = row_number().over(Window.partitionBy(key).orderBy(order_by))
    top_rows = (
        flagged.filter("full")
        .withColumn("place", row_num)
        .filter(col("place") <= limit)
    )
    return (
        flagged.filter(isnull("full"))
        .select(df.columns)
        .union(top_rows.select(df.columns))
    )


def _collect_sample(df: DataFrame, size: int) -> pa.Table:
    return df.select("id", "vector").orderBy(xxhash64("id")).limit(size).toArrow()


def _tune_index(
    queries: DataFrame,
    vectors: DataFrame,
    num_vectors: int,
    k: int,
    max_norm: float,
    settings: IndexSettings,
) -> LshTables:
    """Tune LSH tables to the target recall on the ``k`` true neighbours of a sample of the queries."""
    query_sample = _collect_sample(queries, settings.sample_queries)
    ground_truth = broadcast(materialize(brute_force_search(vectors, query_sample, k)))
    pairs = sorted(
        vectors.join(ground_truth, "id").select("query", "id", "vector").collect()
    )
    pairs = [pair for pair in pairs if pair.query != pair.id] or pairs
    query_by_id = dict(
        zip(query_sample["id"].to_pylist(), query_sample["vector"].to_pylist())
    )
    query_vectors = np.array([query_by_id[pair.query] for pair in pairs])
    neighbours = np.array([pair.vector for pair in pairs])
    vector_sample = np.array(
        _collect_sample(vectors, settings.sample_vectors)["vector"].to_pylist()
    )
    return tune_tables(
        query_vectors,
        neighbours,
        vector_sample,
        num_vectors,
        max_norm,
        settings.tables,
        settings.max_probes,
        settings.recall,
    )
