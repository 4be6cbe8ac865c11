"""Tests for license signature matching, overlap suppression and base phrase counts."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.comparing import get_physical_plan, rows
from tests.llm.corpora import documents, edge_case_documents, read_rows, write_corpus
from tillbook.llm import queries
from tillbook.llm.license_rules import RULES, Priority, LicenseRule
from tillbook.llm.licenses import scan_licenses

LABELS_BY_STATEMENT = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "LGPL-2.1": ["lgpl-2.1"],
    "GPLv2 or later": ["gpl-2.0-or-later"],
    "GNU General Public License as published by the Free Software Foundation; either version 2\n"
    "of the License, or (at your option) any later version.": ["gpl-2.0-or-later"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "Creative Commons Attribution-NonCommercial-ShareAlike": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa-3.0"],
    "for any purpose with or without fee is hereby granted, provided that": ["isc"],
    "All rights reserved. Parts are under the Mozilla Public License 2.0.": [
        "mpl-2.0",
        "proprietary",
    ],
    "Tous droits réservés.": ["proprietary"],
    "Unauthorized copying of this file, via any medium, is strictly prohibited": [
        "proprietary"
    ],
    "This is not licensed under the GNU General Public License.": [],
    "Submit license papers. The poet took artistic license. Er kam mit Licht.": [],
}


def reference_counts(text: str | None) -> tuple:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    matches = [
        (i, name)
        for name, phrase in phrases.items()
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({name for _, name in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_assigns_most_specific_license_label(spark):
    scanned_df = scan_licenses(
        documents(
            spark, [(i, text, None) for i, text in enumerate(LABELS_BY_STATEMENT)]
        )
    )
    actual = rows(scanned_df, "doc_id", "labels", "score")
    assert (
        dict(zip(LABELS_BY_STATEMENT, (labels for _, labels, _ in actual)))
        == LABELS_BY_STATEMENT
    )
    assert all(
        0.5 <= score <= 1 if labels else score == 0 for _, labels, score in actual
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(scanned_df))


def test_priority_and_containment_resolve_overlaps(spark):
    rules = [
        LicenseRule(Priority.NAME, "outer", "a", "a b c"),
        LicenseRule(Priority.NAME, "same span", "a", "a b c"),
        LicenseRule(Priority.NAME, "inner", "b", "b c"),
        LicenseRule(Priority.NAME, "merely overlapping", "d", "c d"),
        LicenseRule(Priority.MENTION, "weaker before", "e", "e f"),
        LicenseRule(Priority.TAG, "strong", "f g", "f g"),
        LicenseRule(Priority.MENTION, "weaker after", "h", "g h"),
        LicenseRule(Priority.TAG, "gated out", "z", "h"),
    ]
    docs = documents(spark, [(1, "A b, c d e f g h", "")])
    ((_, num_words, detections, labels, score),) = rows(scan_licenses(docs, rules))
    assert (num_words, labels, score) == (
        8,
        ["merely overlapping", "outer", "strong"],
        1.0,
    )
    assert [detection[:2] for detection in detections if not detection.suppressed] == [
        (0, 2),
        (2, 3),
        (5, 6),
    ]
    assert len(detections) == 7


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_base_phrase_counts_match_python_reference(spark, medium_dir, tmp_path, corpus):
    texts = [
        "MIT\n\nLicense mit_license mit-licensed",
        "Lesser General Public License",
        "mit license " * 20_000,
    ]
    input_rows = [
        *edge_case_documents()[:6],
        *((i, text, None) for i, text in enumerate(texts)),
    ]
    data_dir = (
        medium_dir
        if corpus == "sample"
        else write_corpus(tmp_path, documents=documents(spark, input_rows))
    )
    actual = rows(queries.license_labels(spark, data_dir))
    expected = [
        (doc_id, *reference_counts(text))
        for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert [row[:6] for row in actual] == sorted(expected)
    assert all(set(row[5].split(",")) <= {"", *row[6].split(",")} for row in actual)


def test_deduplicates_rows_by_id_and_text(spark):
    docs = documents(
        spark, [(1, "GPL", "a"), (1, "GPL", "b"), (1, "no", "a"), (None, "GPL", None)]
    )
    assert rows(scan_licenses(docs), "doc_id", "labels") == [
        (None, ["gpl"]),
        (1, []),
        (1, ["gpl"]),
    ]
    assert scan_licenses(docs.limit(0)).isEmpty()


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
@pytest.mark.parametrize("part", range(20))
def test_keyword_prefilter_has_no_false_negatives(part, data):
    for rule in RULES[part::20]:
        words = set(
            data.draw(
                st.from_regex(rule.regex.replace(r"\S+", "word"), fullmatch=True)
            ).split()
        )
        assert all(
            words & set(alternatives.split("|"))
            for alternatives in rule.keywords.split()
        ), rule
