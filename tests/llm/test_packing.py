"""Tests for tokenization, the least-squares packing plan and the assignment of pieces to sequences."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, crc32
from tokenizers import Tokenizer

from tests.comparing import rows
from tests.llm.corpora import documents, edge_case_documents, read_rows
from tillbook.llm import packing, packing_plan, queries, tokens

FRAGMENTS = [
    *" \n\t\r.,!?'aZ9é…語\u00a0\u0085\u2003\u3000\x1c\x00",
    "  ",
    "'s",
    " the",
    ".\n",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoders(tokenizer) -> list:
    """Return a full-text encoder and word encoders with a cold cache, a warm cache and one that forces evictions."""
    word_encoder = tokens.CachingWordEncoder(tokenizer)
    small_cache_encoder = tokens.CachingWordEncoder(tokenizer, slot_bits=2)
    return [
        tokens.TextEncoder(tokenizer),
        word_encoder,
        word_encoder,
        small_cache_encoder,
        small_cache_encoder,
    ]


def reference_pieces(tokenizer, input_rows, capacity) -> Counter:
    pieces = Counter()
    for doc_id, text, *_ in input_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        for piece, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            pieces[
                doc_id,
                piece,
                start,
                stop - start,
                zlib.crc32(np.array(ids[start:stop], "<u4").tobytes()),
            ] += 1
    return pieces


def validate_sequence_lengths(packed_df, capacity) -> dict[int, int]:
    """Assert that each sequence is contiguous and within capacity, and return the token count per sequence."""
    token_counts = defaultdict(int)
    for seq_id, offset, length in rows(packed_df, "sequence_id", "offset", "length"):
        assert offset == token_counts[seq_id] and offset + length <= capacity
        token_counts[seq_id] += length
    return token_counts


def test_packs_sample_corpus_with_high_efficiency(spark, medium_dir, tokenizer):
    packed_df = queries.packed_pieces(spark, medium_dir)
    actual = Counter(rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32"))
    assert actual == reference_pieces(
        tokenizer, read_rows(medium_dir, "documents", "doc_id", "text"), 1024
    )
    token_counts = validate_sequence_lengths(packed_df, 1024)
    assert sum(token_counts.values()) / (1024 * len(token_counts)) > 0.99


def test_packing_round_trips_edge_cases_and_skewed_lengths(
    spark, as_if_large, tokenizer, tokenizer_file
):
    input_rows = [
        *edge_case_documents(),
        *[(1, "the same", "")] * 300,
        (2, " a" * 63, ""),
        (3, " a" * 64, ""),
    ]
    packed_df = packing.pack_pieces(
        tokens.tokenize_into_pieces(
            documents(spark, input_rows), tokenizer_file, 64, 2
        ),
        64,
    )
    actual = Counter(
        rows(
            packed_df.withColumn("crc", crc32("ids")),
            "doc_id",
            "piece",
            "start",
            "length",
            "crc",
        )
    )
    assert actual == reference_pieces(tokenizer, input_rows, 64)
    sequences = dict(rows(packing.assemble_sequences(packed_df), "sequence_id", "ids"))
    assert {
        seq_id: len(ids) // 4 for seq_id, ids in sequences.items()
    } == validate_sequence_lengths(packed_df, 64)
    for seq_id, offset, ids in rows(packed_df, "sequence_id", "offset", "ids"):
        assert sequences[seq_id][4 * offset :].startswith(ids)


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert queries.pack_documents(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="2 pieces have no length from 1 to 8"):
        packing.pack_pieces(spark.range(10).withColumn("length", col("id")), 8, ["id"])


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
@example(["a" * length for length in range(30)])
@example(["\x00" * length for length in range(30)])
def test_encoders_match_reference_token_ids(tokenizer, encoders, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for encoder in encoders:
        ids, end_offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
        assert [token_ids.tolist() for token_ids in np.split(ids, end_offsets)] == [
            *expected,
            [],
        ]


def test_word_encoder_detects_unsupported_tokenizers(tokenizer):
    unsupported = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    assert tokens.CachingWordEncoder.suits(
        tokenizer
    ) and not tokens.CachingWordEncoder.suits(unsupported)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=30)
)
def test_plan_assigns_each_piece_exactly_once(counts):
    plan = packing_plan.plan_patterns(np.array([0, *counts]))
    lengths = range(1, len(counts) + 1)
    planned_counts = [
        sum(pattern.count(length) * repeats for pattern, repeats in plan.items())
        for length in lengths
    ]
    assert planned_counts == counts and all(
        sum(pattern) <= len(counts) for pattern in plan
    )


def test_repeat_counts_are_least_squares_optimal():
    histogram = np.append(0, np.random.default_rng(1).integers(1, 10**6, 64))
    patterns = packing_plan.enumerate_exact_patterns(histogram)
    repeats = packing_plan.fit_repeat_counts(patterns, histogram)
    matrix = np.array([np.bincount(pattern, minlength=65)[1:] for pattern in patterns])
    gradient = matrix @ (histogram[1:] - repeats @ matrix)
    assert (
        repeats.min() >= 0
        and gradient.max() < 0.5
        and np.abs(gradient[repeats > 0]).max() < 1e-3
    )


def test_plan_uses_fewer_sequences_than_best_fit_decreasing():
    histogram = np.bincount([4] * 600 + [3] * 1200, minlength=11)
    assert packing_plan.plan_patterns(histogram) == {(4, 3, 3): 600}
    assert packing_plan.best_fit_decreasing(histogram).total() == 700
