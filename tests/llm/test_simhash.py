"""Tests for SimHash near-duplicate grouping, checked against all-pairs comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import bit_count, col, xxhash64

from tests.comparing import rows
from tests.llm.corpora import documents, edge_case_documents, generate_text, read_rows
from tillbook.llm import popcount_grid, queries, simhash
from tillbook.session import create_literal_df


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def reference_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {frozenset(members) for members in components.values()}


def find_pairs_within_radius(
    fingerprints: list[int], radius: int
) -> list[tuple[int, int]]:
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return [
        (fingerprints[a], fingerprints[b])
        for a, b in np.argwhere(np.bitwise_count(values[:, None] ^ values) <= radius)
    ]


def test_sample_corpus_components_match_brute_force(spark, medium_dir):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_rows(medium_dir, "documents", "doc_id", "text")
    }
    distinct = sorted(set(fingerprints.values()))
    component_ids = {}
    for group in reference_components(distinct, find_pairs_within_radius(distinct, 4)):
        component_ids |= dict.fromkeys(
            group,
            min(doc_id for doc_id, value in fingerprints.items() if value in group),
        )
    actual = rows(
        queries.simhash_components(spark, medium_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == sorted(
        (doc_id, f"{value:016x}", component_ids[value])
        for doc_id, value in fingerprints.items()
    )
    assert len(set(component_ids.values())) < len(distinct)


@pytest.mark.parametrize(
    ("radius", "block_points"), [(4, 50_000), (4, 60), (2, 50_000), (0, 50_000)]
)
def test_edges_span_chains_dense_clusters_and_identical_grid_points(
    spark, as_if_large, radius, block_points
):
    rng = random.Random(radius)
    fingerprints = {rng.getrandbits(64) for _ in range(1500)} | {
        0,
        2**64 - 1,
        2**63,
        15,
        31 << 20,
    }
    centre = chain_node = rng.getrandbits(64)
    for _ in range(700):
        chain_node ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        # Cover a chain, a dense cluster, points sharing half their coordinates, and fingerprints on one grid point.
        fingerprints |= {
            chain_node,
            centre ^ rng.getrandbits(14) << 9,
            rng.getrandbits(64) & 0x0F0F0F0F0F0F0F0F,
        }
        fingerprints.add(
            sum(
                rng.choice((1, 2) if axis < 11 else (1,)) << 2 * axis
                for axis in range(32)
            )
        )
    signed = [value - (value >> 63 << 64) for value in fingerprints]
    edges = rows(
        popcount_grid.find_spanning_edges(
            create_literal_df(spark, zip(signed), "node long"), radius, block_points
        )
    )
    assert reference_components(signed, edges) == reference_components(
        signed, find_pairs_within_radius(signed, radius)
    )


def test_popcount_manhattan_distance_is_lower_bound_on_hamming_distance(spark):
    pairs_df = spark.range(500).select(
        xxhash64("id").alias("a"), xxhash64("id", "id").alias("b")
    )
    manhattan = bit_count(
        popcount_grid.embed_fingerprint(col("a")).bitwiseXOR(
            popcount_grid.embed_fingerprint(col("b"))
        )
    )
    for a, b, distance in pairs_df.select("*", manhattan).collect():
        assert distance == sum(
            abs((a & axis).bit_count() - (b & axis).bit_count())
            for axis in popcount_grid.AXES
        )
        assert distance <= ((a ^ b) % 2**64).bit_count()


def test_groups_edge_cases_and_keeps_one_row_per_group(spark, as_if_large):
    long_text = generate_text(1, 4000)
    input_rows = [
        *edge_case_documents(),
        (7, long_text, "a"),
        (5, long_text + " more", "a"),
        (None, long_text.upper(), "a"),
    ]
    docs = documents(
        spark,
        [
            *input_rows,
            *((doc_id, generate_text(2, 50), "hot") for doc_id in range(100, 400)),
        ],
    )
    actual = rows(simhash.near_duplicate_groups(docs))
    assert len(actual) == len(input_rows) + 300
    assert {(row[0], row[1] % 2**64) for row in actual} >= {
        (row[0], reference_fingerprint(row[1])) for row in input_rows
    }
    expected_sizes = {
        (900, 3),
        (903, 1),
        (904, 1),
        (905, 1),
        (906, 2),
        (907, 1),
        (None, 1),
        (5, 3),
        (100, 300),
    }
    assert {row[2:] for row in actual} == expected_sizes

    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in rows(deduplicated_df, "doc_id")] == [
        None,
        5,
        100,
        900,
        903,
        904,
        905,
        906,
        907,
        907,
    ]


def test_empty_input_produces_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()
