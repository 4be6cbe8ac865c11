"""Tests for text statistics, checked against a pure-Python reference, and for boilerplate line removal."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat_ws, lit, size

from tests.comparing import get_physical_plan, rows
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    read_rows,
    write_corpus,
)
from tillbook.llm import queries
from tillbook.llm.boilerplate import BoilerplateThresholds, remove_boilerplate
from tillbook.llm.text_statistics import with_text_statistics


def reference_statistics(text: str | None) -> tuple:
    word_pattern, text = re.compile(r"[^\x20\x09-\x0D]+"), text or ""
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_statistics_match_python_reference(spark, medium_dir, tmp_path, corpus):
    texts = [
        "a a a",
        "a a a a",
        "a b c\x01 a b c a b c! a b c",
        "x\n \nx\n \nx\r\n#<>",
        "a b " * 100_000,
    ]
    input_rows = [
        *edge_case_documents(),
        *((i, text, "c") for i, text in enumerate(texts)),
    ]
    data_dir = (
        medium_dir
        if corpus == "sample"
        else write_corpus(tmp_path, documents=documents(spark, input_rows))
    )
    result_df = queries.quality_verdicts(spark, data_dir)
    actual = rows(result_df)
    expected = [
        (doc_id, *reference_statistics(text))
        for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert Counter(row[:7] for row in actual) == Counter(expected)
    assert not any(row[6] and row[7] for row in actual)
    assert sum(row[7] for row in actual) >= 0.98 * sum(not row[6] for row in actual)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    trigram = col("id").cast("string"), lit("b"), lit("c")
    by_hash = (
        spark.range(300_000)
        .groupBy(F.hash(*trigram))
        .agg(collect_list(concat_ws(" ", *trigram)).alias("all"))
    )
    docs = by_hash.filter(size("all") > 1).select(concat_ws(" ", "all").alias("text"))
    assert set(rows(with_text_statistics(docs), "n_repeat_words")) == {(0,)}


def test_lines_are_counted_per_host_and_distinct_document(spark, as_if_large):
    input_rows = [
        (
            page,
            f"HOME  |  Page {page}\n{generate_text(page, 40)}\n\nhome | page 1",
            None,
        )
        for page in range(200)
    ]
    input_rows += [
        (200, "Home | page 7\nToo little left.", None),
        (201, "Short but whole.", None),
        (202, None, None),
    ]
    input_rows += [
        (300 + page, f"home | page 1\n{generate_text(page, 40)}", "small")
        for page in range(3)
    ]
    input_rows += [(400, f"{generate_text(400, 40)}\n" * 5, "copies")] * 50 + [
        input_rows[0]
    ]
    thresholds = BoilerplateThresholds(
        max_documents=3, max_share=0.0, min_words_left=10
    )
    cleaned_df = remove_boilerplate(documents(spark, input_rows), thresholds)
    actual = rows(
        cleaned_df,
        "doc_id",
        "clean_text",
        "removed_lines",
        "removed_words",
        "depleted",
        "key",
    )
    assert len(actual) == len(input_rows)
    assert actual[1:201] == [
        (page, generate_text(page, 40) + "\n", 2, 8, False, "extra")
        for page in range(200)
    ]
    assert actual[201][1:5] == ("Too little left.", 1, 4, True)
    assert [row[1:5] for row in actual[202:204]] == [
        ("Short but whole.", 0, 0, False),
        ("", 0, 0, False),
    ]
    assert all(row[2:5] == (0, 0, False) for row in actual[204:])


def test_removes_only_lines_above_both_thresholds(spark):
    footers = [
        "rare\n" * (page < 10) + "often " * 99 * (page < 11) for page in range(100)
    ]
    docs = documents(
        spark,
        [
            (page, f"{generate_text(page, 30)}\n{footer}", "a")
            for page, footer in enumerate(footers)
        ],
    )
    actual = rows(
        remove_boilerplate(docs, BoilerplateThresholds(max_documents=2, max_share=0.1)),
        "removed_words",
        "depleted",
    )
    assert Counter(actual) == {(0, False): 89, (99, True): 11}
    assert remove_boilerplate(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("line_words", [60, 4])
def test_shared_passage_verdicts_are_independent_of_source_size(
    spark, tmp_path, line_words
):
    passage = generate_text(1000, 60, line_words).replace("\n", "\n\n")
    texts = [f"{passage}\n{generate_text(page, 20)}\nThank you." for page in range(20)]
    input_rows = [(page, text, "small") for page, text in enumerate(texts)]
    input_rows += [(page, text, "large") for page, text in enumerate(texts, 20)]
    filler_df = spark.range(40, 30_000).selectExpr(
        "id", "translate(string(id), '0123456789', 'abcdefghij')", "'large'"
    )
    docs = (
        documents(spark, input_rows).select("doc_id", "text", "source").union(filler_df)
    )
    verdicts_df = queries.quality_verdicts(
        spark, write_corpus(tmp_path, documents=docs)
    )
    actual = rows(
        verdicts_df.filter("doc_id < 40 OR removed_lines > 0"),
        "doc_id",
        "base_failed",
        "kept",
        "removed_words",
    )
    # Only the two-word "Thank you." line could match by chance in the large source, so it is kept there.
    assert actual == [
        (page, False, False, 62 if page < 20 else 60) for page in range(40)
    ]
