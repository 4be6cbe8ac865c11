"""Removing the lines that a host repeats across its documents, such as menus and footers. Built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    countDistinct,
    first,
    greatest,
    isnull,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.columns import let, lines, empty_if_null, words
from tillbook.llm.lookups import salted_lookup_join
from tillbook.session import materialize


@dataclass(frozen=True)
class BoilerplateThresholds:
    """When a line is boilerplate, and when too little of a document is left without it."""

    max_documents: int = 5
    """A line is shared if it is in more distinct documents of a host than this. Only shared lines go."""
    max_share: float = 0.001
    """Outside a passage, a line must also be in more than this share of them, as short lines agree by chance."""
    min_words_left: int = 50
    min_share_left: float = 0.5
    min_passage_words: int = 8
    """A shared line, or an unbroken run of them, with so many words is a passage. It goes however large the host."""


def remove_boilerplate(
    docs: DataFrame,
    limits: BoilerplateThresholds = BoilerplateThresholds(),
    host_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``clean_text``, ``removed_lines``, ``removed_words`` and ``depleted`` to every row.

    Lines are compared regardless of case, spacing and the value of numbers. Lines without a word always stay. A
    document is depleted if it loses a line and what is left falls short of either minimum; a null or empty text
    loses nothing. Documents are told apart by their text, so exact copies and repeated rows count once and do not
    erase each other. A null host is a host like any other.

    Only hashes of lines are shuffled. The texts take part in the last join only if ``clean_text`` is used.
    """
    text = empty_if_null(text_column)
    host = xxhash64(host_column, isnull(host_column))
    document = struct(
        xxhash64(host, text).alias("hash"), octet_length(text).alias("bytes")
    )
    occurrences = _explode_lines(
        docs.select(host.alias("host"), document.alias("document"), text.alias("text"))
    )
    judged = salted_lookup_join(
        occurrences,
        col("line"),
        _find_shared_lines(occurrences, limits),
        col("document"),
    )
    shared = when(
        col("frequent").isNotNull(), struct("place", "number", "words", "frequent")
    )
    gathered = judged.groupBy(col("document").alias("key")).agg(
        F.max("copies").alias("key_rows"),
        let(
            sort_array(collect_list(shared)),
            lambda found: _select_boilerplate_lines(found, limits),
        ).alias("lost"),
        F.sum("words").alias("words"),
    )
    lost = col("lost")
    losses = gathered.withColumns(
        {"removed_lines": lost["number"], "removed_words": _total_words(lost)}
    ).drop("lost")
    left = col("words") - col("removed_words")
    too_little = (left < limits.min_words_left) | (
        left < limits.min_share_left * col("words")
    )
    losses = (
        losses.filter(col("removed_words") > 0)
        .withColumn("depleted", too_little)
        .drop("words")
    )

    removed = coalesce("removed_lines", array().cast("array<int>"))
    marked = salted_lookup_join(docs, document, losses, col(id_column))
    return marked.withColumn("clean_text", _remove_lines(text, removed)).withColumns(
        {
            "removed_lines": size(removed).cast("long"),
            "removed_words": coalesce("removed_words", lit(0)),
            "depleted": coalesce("depleted", lit(False)),
        }
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """``host, document, copies, place, number, line, words`` for each line with a word of each distinct document.

    ``number`` counts all lines of the document, and ``place`` only those with a word.
    """

    def described(found: Column, number: Column) -> Column:
        normalised = regexp_replace(lower(concat_ws(" ", found)), "[0-9]+", "0")
        line = xxhash64("host", normalised)
        return struct(
            number.alias("number"), line.alias("line"), size(found).alias("words")
        )

    all_lines = transform(transform(lines("text"), lambda line: words(line)), described)
    hashed = docs.select(
        "host",
        "document",
        F.filter(all_lines, lambda line: line["words"] > 0).alias("lines"),
    )
    distinct = hashed.groupBy("host", "document").agg(
        count("*").alias("copies"), first("lines").alias("lines")
    )
    placed = materialize(distinct).select(
        "host", "document", "copies", posexplode("lines").alias("place", "found")
    )
    return placed.select("host", "document", "copies", "place", "found.*")


def _find_shared_lines(
    occurrences: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    """``key, key_rows, frequent`` for shared lines; frequent ones exceed the share. A hash includes the host."""
    documents = countDistinct("document")
    counted = occurrences.groupBy("host", "line").agg(
        documents.alias("documents"), count("*").alias("times")
    )
    hosts = occurrences.groupBy(col("host").alias("key")).agg(
        documents.alias("key_rows"), documents.alias("total")
    )
    common = counted.filter(col("documents") > limits.max_documents)
    frequent = col("documents") > limits.max_share * col("total")
    return salted_lookup_join(common, col("host"), hosts, col("line")).select(
        col("line").alias("key"),
        col("times").alias("key_rows"),
        frequent.alias("frequent"),
    )


def _select_boilerplate_lines(shared: Column, limits: BoilerplateThresholds) -> Column:
    """Of a document's shared lines, sorted by place, those that are frequent or part of a passage.

    A frequent line may stand beside any other, so it neither breaks a run nor adds to its words. Every line has a
    word, so ``min_passage_words`` lines to either side are enough to tell a passage.
    """
    reach = limits.min_passage_words

    def in_passages(rare: Column) -> Column:
        def in_passage(line: Column, at: Column) -> Column:
            nearby = F.slice(rare, greatest(at - reach, lit(0)) + 1, 2 * reach + 1)
            return (
                _total_words(
                    F.filter(nearby, lambda other: other["run"] == line["run"])
                )
                >= reach
            )

        return F.filter(rare, in_passage)

    in_runs = transform(
        shared, lambda line, at: line.withField("run", line["place"] - at)
    )
    passages = let(F.filter(in_runs, lambda line: ~line["frequent"]), in_passages)
    return concat(F.filter(in_runs, lambda line: line["frequent"]), passages)


def _total_words(found: Column) -> Column:
    return aggregate(
        found, lit(0).cast("long"), lambda total, line: total + line["words"]
    )


def _remove_lines(text: Column, numbers: Column) -> Column:
    def remaining(found: Column) -> Column:
        kept = array_except(sequence(lit(0), size(found) - 1), numbers)
        return concat_ws("\n", transform(kept, lambda number: found[number]))

    return when(size(numbers) > 0, let(lines(text), remaining)).otherwise(text)
