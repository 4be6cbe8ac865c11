"""Detect licence statements with prioritised pattern rules. Uses only built-in Spark functions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    flatten,
    forall,
    from_json,
    inline_outer,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tillbook.llm.columns import ascii_lower, document_key, let, empty_if_null
from tillbook.llm.license_rules import CONFIDENCE, RULES, Priority, LicenseRule

# Matches runs of digits, lowercase letters and non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULES_SCHEMA = "array<struct<rule int, label string, priority int, keywords array<array<string>>, regex string>>"


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_words``, ``detections``, sorted unsuppressed ``labels`` and their max ``score``.

    A detection has ``first_word`` and ``last_word`` (zero-based), ``rule`` (an index into ``rules``), ``label`` and
    a ``suppressed`` flag. It is suppressed if it overlaps a detection of higher priority or is contained in one of
    equal priority, so "GNU Lesser General Public License" is not also reported as the GPL.

    A rule's regex runs only on texts that contain its keywords, and only detections are shuffled. Null or empty
    text yields no words, no labels and a score of zero. Rows are deduplicated by id and text; a null id is treated
    as a regular id value.
    """
    tokens = regexp_extract_all(
        ascii_lower(empty_if_null(text_column)), lit(LICENSE_WORD_PATTERN), 0
    )
    scanned = docs.select(
        document_key(id_column, text_column).alias("document"), tokens.alias("words")
    ).select(
        "document",
        size("words").cast("long").alias("n_words"),
        let(col("words"), lambda words: _detect_licenses(words, rules)).alias("found"),
    )
    detections = scanned.dropDuplicates(["document"]).select(
        "document", "n_words", inline_outer("found")
    )
    is_reported = ~col("suppressed") & col("label").isNotNull()
    confidence = lit([CONFIDENCE[priority] for priority in Priority])[
        col("priority") - int(min(Priority))
    ]
    detection = when(
        col("rule").isNotNull(),
        struct("first_word", "last_word", "rule", "label", "suppressed"),
    )
    return (
        detections.withColumn("suppressed", _is_suppressed())
        .groupBy("document", "n_words")
        .agg(
            sort_array(collect_list(detection)).alias("detections"),
            sort_array(collect_set(when(is_reported, col("label")))).alias("labels"),
            F.max(when(is_reported, confidence).otherwise(0.0)).alias("score"),
        )
        .select(
            col("document.id").alias(id_column),
            "n_words",
            "detections",
            "labels",
            "score",
        )
    )


def _detect_licenses(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return all matches of the rules whose keywords occur in ``words``, or null if no rule passes that prefilter.

    The rules are passed as one constant array, so the query plan does not grow with the rule count. Each word is
    prefixed with its index before matching, as in ``<0>the<1>mit<2>license<``, so a match includes its own position.
    """
    rows = [_serialize_rule(i, rule) for i, rule in enumerate(rules)]
    keywords = sorted(
        {
            word
            for row in rows
            for alternatives in row["keywords"]
            for word in alternatives
        }
    )

    def filter_rules(hits: Column) -> Column:
        def has_keywords(rule: Column) -> Column:
            return forall(
                rule["keywords"],
                lambda alternatives: arrays_overlap(alternatives, hits),
            )

        return when(
            size(hits) > 0,
            F.filter(from_json(lit(json.dumps(rows)), _RULES_SCHEMA), has_keywords),
        )

    def apply_rules(candidates: Column) -> Column:
        indexed_words = transform(
            words, lambda word, i: concat(lit("<"), i.cast("string"), lit(">"), word)
        )
        text = concat(concat_ws("", indexed_words), lit("<"))
        matches = let(
            text,
            lambda txt: flatten(
                transform(candidates, lambda rule: _find_rule_matches(txt, rule))
            ),
        )
        return when(size(candidates) > 0, matches)

    return let(
        let(array_intersect(words, split(lit(" ".join(keywords)), " ")), filter_rules),
        apply_rules,
    )


def _serialize_rule(index: int, rule: LicenseRule) -> dict:
    indexed_regex = rule.regex.replace(r"\S", "[^<]").replace(" ", r"(?:<\d+>)")
    return {
        "rule": index,
        "label": rule.label,
        "priority": int(rule.priority),
        "keywords": [alternatives.split("|") for alternatives in rule.keywords.split()],
        "regex": rf"<\d+>(?:{indexed_regex})(?=<)",
    }


def _find_rule_matches(indexed_text: Column, rule: Column) -> Column:
    def to_detection(match: Column) -> Column:
        first = (
            substring_index(substring_index(match, ">", 1), "<", -1)
            .cast("long")
            .alias("first_word")
        )
        last = (
            substring_index(substring_index(match, "<", -1), ">", 1)
            .cast("long")
            .alias("last_word")
        )
        return struct(
            first,
            last,
            *(rule[field].alias(field) for field in ("rule", "label", "priority")),
        )

    return transform(regexp_extract_all(indexed_text, rule["regex"], 0), to_detection)


def _is_suppressed() -> Column:
    """Flag suppressed detections using forward and backward windows that track span boundaries per priority."""
    first, last, priority, rule = (
        col(name) for name in ("first_word", "last_word", "priority", "rule")
    )
    sort_keys = [first, -last, -priority, rule]
    window = Window.partitionBy("document").rowsBetween(Window.unboundedPreceding, -1)
    preceding = window.orderBy(*sort_keys)
    following = window.orderBy(*(key.desc() for key in sort_keys))
    suppressed = lit(False)
    for level in map(int, Priority):
        contained = F.max(when(priority == level, last)).over(preceding) >= last
        overlaps_preceding = (
            F.max(when(priority > level, last)).over(preceding) >= first
        )
        overlaps_following = (
            F.min(when(priority > level, first)).over(following) <= last
        )
        suppressed |= (priority == level) & (
            contained | overlaps_preceding | overlaps_following
        )
    return coalesce(suppressed, lit(False))
