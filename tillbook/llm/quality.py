"""A quality classifier that labels every line good or bad with a conditional random field."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, batched
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, length, xxhash64

from tillbook.llm.columns import empty_if_null
from tillbook.llm.crf import LinearChainCRF, fit_crf
from tillbook.session import materialize

_TEXTS_PER_BATCH = 1024
_PROSE_PUNCTUATION = ".,;:'\"()-"
_CHARACTER_CLASSES = {
    "a": ascii_lowercase,
    "A": ascii_uppercase,
    "0": digits,
    ".": _PROSE_PUNCTUATION,
    "!": "!?",
    "#": "".join(char for char in punctuation if char not in _PROSE_PUNCTUATION + "!?"),
}
_TO_CLASS = bytes.maketrans(
    "".join(_CHARACTER_CLASSES.values()).encode(),
    "".join(name * len(chars) for name, chars in _CHARACTER_CLASSES.items()).encode(),
)
# Per-line count fields, in column order. The last four are byte counts per character class.
_COUNT_FIELDS = (
    "bytes",
    "words",
    "distinct",
    "ends_sentence",
    "seen_before",
    "capitals",
    "digits",
    "shouts",
    "symbols",
)


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    sample_documents: int = 5_000,
    sample_lines: int = 200_000,
    penalty: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LinearChainCRF:
    """Fit a line-level CRF on documents labelled 1 (good) or 0 (bad).

    Features come from the text only; ids are the join key for labels. Whole documents are sampled by id hash, up to
    ``sample_documents`` documents and ``sample_lines`` lines in total. Null labels and null ids are ignored.
    Conflicting labels are resolved by majority vote, with ties labelled good. If there are no labels, every line is
    equally likely to be good or bad.

    Lines inherit their document's label. Because bad documents also contain good lines, an initial model that treats
    lines independently relabels those it predicts as good. Half of the documents are also concatenated in pairs to
    provide examples where quality changes mid-text, from which the CRF learns how likely those transitions are.
    """
    counts, doc_labels = _collect_training_sample(
        docs,
        labels,
        label_column,
        sample_documents,
        sample_lines,
        id_column,
        text_column,
    )
    features, lengths = line_features(counts)
    line_labels = np.repeat(doc_labels, lengths)
    unit_lengths = np.ones(len(line_labels), np.int64)
    predicted_good = (
        fit_crf(features, line_labels, unit_lengths, penalty).marginals(
            features, unit_lengths
        )
        > 0.5
    )
    midpoint = len(counts) // 2
    features, lengths = line_features(
        [*counts[:midpoint], *map(np.concatenate, batched(counts[midpoint:], 2))]
    )
    return fit_crf(features, line_labels | predicted_good, lengths, penalty)


def quality_score(text: Column | str, model: LinearChainCRF) -> Column:
    """Return the expected fraction (0 to 1) of the text in good lines, using forward-backward marginals.

    Each line containing a word is weighted by its length. Texts without words, including null and empty ones, score 0.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        counts = (compute_line_counts(text.as_py()) for text in texts)
        batch_scores = [
            _score_documents(batch, model)
            for batch in batched(counts, _TEXTS_PER_BATCH)
        ]
        return pa.chunked_array(batch_scores, pa.float64()).combine_chunks()

    return score(empty_if_null(text).cast("binary"))


def _score_documents(counts: Sequence[np.ndarray], model: LinearChainCRF) -> np.ndarray:
    features, lengths = line_features(counts)
    num_bytes, num_words = np.concatenate(counts)[:, :2].T
    weights = np.where(num_words > 0, num_bytes, 0.0)
    starts = lengths.cumsum() - lengths
    expected_good_bytes = np.add.reduceat(
        weights * model.marginals(features, lengths), starts
    )
    return expected_good_bytes / np.maximum(np.add.reduceat(weights, starts), 1)


def compute_line_counts(text: bytes) -> np.ndarray:
    """Return one row of ``_COUNT_FIELDS`` values per line of a UTF-8 text."""
    rows, seen = [], set()
    for line in text.split(b"\n"):
        words = line.split()
        classes = line.translate(_TO_CLASS)
        ends_sentence = line.rstrip().endswith((b".", b"!", b"?"))
        rows.append(
            (
                len(line),
                len(words),
                len(set(words)),
                ends_sentence,
                line in seen,
                *map(classes.count, b"A0!#"),
            )
        )
        seen.add(line)
    return np.array(rows, np.int32)


def line_features(counts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per line, and the number of lines in each document.

    Each row contains the features of the current, previous and next lines, plus document length features.
    """
    lengths = np.array([len(doc_counts) for doc_counts in counts], np.int64)
    num_bytes, num_words, num_distinct, ends_sentence, is_duplicate, *class_counts = (
        np.concatenate([np.empty((0, len(_COUNT_FIELDS))), *counts]).T
    )
    repetition_ratio = (num_words - num_distinct) / np.maximum(num_words, 1)
    current = np.column_stack(
        [
            np.ones_like(num_bytes),
            np.log1p(num_words) / 4,
            np.log1p(num_bytes / np.maximum(num_words, 1)) - 2,
            repetition_ratio,
            repetition_ratio**2,
            ends_sentence,
            is_duplicate,
            *(2 * np.sqrt(count / np.maximum(num_bytes, 1)) for count in class_counts),
        ]
    )
    lag = np.roll(current, 1, axis=0)
    lead = np.roll(current, -1, axis=0)
    lag[lengths.cumsum() - lengths] = lead[lengths.cumsum() - 1] = 0
    doc_word_counts = np.repeat(
        [doc_counts[:, 1].sum() for doc_counts in counts], lengths
    )
    return (
        np.column_stack(
            [
                current,
                lag,
                lead,
                *(np.exp(-doc_word_counts / scale) for scale in (10, 40)),
            ]
        ),
        lengths,
    )


def _collect_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_docs: int,
    max_lines: int,
    id_column: str,
    text_column: str,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect each sampled document's per-line counts and label (True for good) to the driver."""

    @arrow_udf("binary")
    def encode_counts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_line_counts(text.as_py()).tobytes() for text in texts], pa.binary()
        )

    texts = docs.select(
        col(id_column).alias("id"),
        empty_if_null(text_column).cast("binary").alias("text"),
    )
    majority_labels = labels.groupBy(col(id_column).alias("id")).agg(
        (avg(col(label_column).cast("int")) >= 0.5).alias("good")
    )
    matched_labels = majority_labels.dropna().join(texts.select("id").distinct(), "id")
    sampled_labels = broadcast(
        matched_labels.orderBy(xxhash64("id"), "id").limit(max_docs)
    )
    sort_key = xxhash64("id", "text").alias("turn")
    sample = materialize(
        texts.join(sampled_labels, "id")
        .select(sort_key, "good", encode_counts("text").alias("counts"))
        .distinct()
    )

    line_count = (length("counts") / (4 * len(_COUNT_FIELDS))).alias("lines")
    sample = sample.filter(line_count <= max_lines).orderBy("turn")
    lengths = [row.lines for row in sample.select(line_count).limit(max_docs).collect()]
    rows = sample.limit(
        sum(total <= max_lines for total in accumulate(lengths))
    ).collect()
    counts = [
        np.frombuffer(row.counts, np.int32).reshape(-1, len(_COUNT_FIELDS))
        for row in rows
    ]
    return counts, np.array([row.good for row in rows], bool)
