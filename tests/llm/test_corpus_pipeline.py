"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.comparing import rows
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    write_corpus,
)
from tillbook.session import materialize, create_literal_df

# Synthetic address, not real PII.
EMAIL_ADDRESS = "someone.7@example.org"


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    input_rows = [
        (seed, generate_text(seed, 100 + seed), "ab"[seed % 2]) for seed in range(100)
    ]
    # Add deliberately corrupted texts, an exact duplicate, a near duplicate and a text containing PII.
    input_rows += [
        (seed, generate_text(seed, 120).replace(" ", "$$$ "), "a")
        for seed in range(100, 130)
    ]
    input_rows += [
        (200, generate_text(1, 101), "a"),
        (904_000, generate_text(905, 60_000) + " End.", "a"),
    ]
    input_rows += [
        (202, f"{generate_text(202, 90)} {EMAIL_ADDRESS}", "b"),
        *edge_case_documents(),
    ]
    docs = documents(spark, input_rows).withColumns(
        {"n_chars": length("text").cast("long"), "copies": lit("extra")}
    )
    labels_df = create_literal_df(
        spark,
        [(seed, int(seed < 100)) for seed in range(130)],
        "doc_id long, quality int",
    )
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels_df
    )


def test_each_stage_applies_its_transformation(spark, corpus_dir):
    dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], corpus_dir)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    _, filtered, deduplicated, masked, mixed = (
        Counter(row[0] for row in rows(df, "doc_id")) for df in dfs[:-1]
    )

    assert set(range(100)) <= set(filtered) and not {
        *range(100, 130),
        900,
        901,
        902,
    } & set(filtered)
    assert filtered - deduplicated == {200: 1, 904_000: 1, 906: 1}
    ((doc_id, text, *_),) = set(rows(dfs[3])) - set(rows(dfs[2]))
    assert (
        masked == deduplicated
        and doc_id == 202
        and "@" in text
        and EMAIL_ADDRESS not in text
    )
    assert set(rows(dfs[4])) <= set(rows(dfs[3])) and mixed[202] == 2
    assert (
        Counter(row[0] for row in rows(dfs[5].filter("piece = 0"), "doc_id")) == mixed
    )
    assert rows(corpus_pipeline.run(spark, corpus_dir)) == rows(dfs[5])


def test_empty_corpus_produces_no_sequences(spark, corpus_dir, tmp_path):
    tables = {
        name: spark.read.parquet(f"{corpus_dir}/{name}.parquet").limit(0)
        for name in ("documents", "labels")
    }
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, **tables)).isEmpty()
