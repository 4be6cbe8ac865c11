"""Tests for LSH nearest-neighbour search, checked against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.comparing import rows
from tests.llm.corpora import read_rows, with_conflicting_columns
from tillbook.llm import multiprobe, queries, vector_shards
from tillbook.llm.neighbours import IndexSettings, nearest_neighbours
from tillbook.session import create_literal_df


def embeddings(spark, input_rows):
    return with_conflicting_columns(
        create_literal_df(spark, input_rows, "vec_id long, embedding array<double>")
    )


def recall(
    results: list[tuple], vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Validate the ranks, ordering and scores of the results, then return recall@k."""
    hits = 0
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        neighbours = [row for row in results if row[0] == query_id]
        assert [row[1] for row in neighbours] == list(range(1, k + 1))
        assert [(-row[3], row[2]) for row in neighbours] == sorted(
            {(-scores[row[2]], row[2]) for row in neighbours}
        )
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        assert query_id not in [row[2] for row in neighbours]
        hits += len(set(top_k) & {row[2] for row in neighbours})
    return hits / (k * len(query_ids))


def test_recall_on_sample_embeddings(spark, medium_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_rows(medium_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert (
        recall(
            rows(queries.embedding_neighbours(spark, medium_dir)),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.9
    )


def test_recall_with_unequal_norms_duplicates_and_bucket_skew(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(vector_shards, "SHARD_VALUES", 20_000)
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 12)) * rng.lognormal(0, 0.5, (3000, 1))
    vectors[::3] = vectors[0]
    vectors[1::3] = 3 * vectors[1] + rng.standard_normal((1000, 12)) / 1000
    df = embeddings(spark, enumerate(vectors.tolist()))
    # Most queries are outside the tuning sample.
    result_df = nearest_neighbours(
        df, df.filter("vec_id % 10 = 0"), 10, IndexSettings(sample_queries=60)
    )
    assert recall(rows(result_df), vectors, range(0, 3000, 10), 10) >= 0.9


def test_returns_k_neighbours_when_probes_find_too_few_candidates(spark):
    vectors = np.random.default_rng(2).standard_normal((300, 16))
    df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = nearest_neighbours(
        df, df.filter("vec_id < 5"), 299, IndexSettings(recall=0.2, tables=1)
    )
    assert recall(rows(result_df), vectors, range(5), 299) == 1


def test_brute_force_search_scores_floats_in_double_precision(spark):
    vectors = (
        np.random.default_rng(5)
        .standard_normal((500, 8), np.float32)
        .astype(np.float64)
    )
    df = embeddings(spark, enumerate(vectors.tolist()))
    float_df = df.selectExpr(
        "vec_id AS id", "CAST(embedding AS array<float>) AS vector"
    )
    result_df = vector_shards.brute_force_search(
        float_df, float_df.filter("id < 3").toArrow(), 5
    )
    scores = (vectors[:3, None] * vectors).cumsum(axis=2)[:, :, -1]
    top_k = np.sort(np.argsort(-scores)[:, :5])
    assert rows(result_df) == [
        (query, vec_id, scores[query, vec_id])
        for query in range(3)
        for vec_id in top_k[query]
    ]


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [9.0, 9.0]),
        (2, [2.0]),
        (3, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    result_df = nearest_neighbours(df, df.filter("vec_id = 1 OR vec_id >= 10"), 20)
    assert rows(result_df) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    assert nearest_neighbours(df.limit(0), df, 20).dtypes == result_df.dtypes
    assert nearest_neighbours(
        df.filter("vec_id = 2"), df.filter("vec_id = 2"), 20
    ).isEmpty()


def test_probes_are_ordered_by_hit_rate():
    rng = np.random.default_rng(3)
    query_vectors = rng.standard_normal((20_000, 40))
    query_vectors /= np.linalg.norm(query_vectors, axis=1, keepdims=True)
    neighbours = query_vectors + rng.standard_normal(query_vectors.shape) / 30
    neighbours /= np.linalg.norm(neighbours, axis=1, keepdims=True)
    tables = multiprobe.LshTables.draw(
        40, 1.0, tables=2, hashes=6, width=0.6, probes=32
    )
    probed_buckets = tables.probes(query_vectors)
    assert (np.diff(np.sort(probed_buckets, axis=2)) != 0).all()
    hit_rates = (probed_buckets == tables.buckets(neighbours)[:, :, None]).mean(
        axis=(0, 1)
    )
    bin_means = [
        bin_rates.mean() for bin_rates in np.split(hit_rates, [1, 2, 4, 8, 16])
    ]
    assert (
        bin_means == sorted(bin_means, reverse=True)
        and hit_rates.sum() > 3 * hit_rates[0]
    )


def test_tuned_tables_prune_most_candidates_on_clustered_data():
    rng = np.random.default_rng(4)
    vectors = (
        rng.standard_normal((200, 32)).repeat(10, axis=0)
        + rng.standard_normal((2000, 32)) / 5
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tables = multiprobe.tune_tables(
        vectors[::10], vectors[1::10], vectors, 10**6, 1.0, 16, 64, 0.95
    )
    is_candidate = np.isin(tables.buckets(vectors), tables.probes(vectors[5:6])).any(
        axis=1
    )
    assert (
        is_candidate[:10].mean() == pytest.approx(1, abs=0.2)
        and is_candidate.mean() < 0.02
    )
