"""Per-document statistics that distinguish prose from lists, spam and repetitive text. Uses only Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    substring_index,
    transform,
)

from tillbook.llm.columns import (
    WORD_PATTERN,
    let,
    lines,
    empty_if_null,
    unique_column_names,
    words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"


def with_text_statistics(
    docs: DataFrame, ngram_size: int = 3, text_column: str = "text"
) -> DataFrame:
    """Add five count columns to every row, including duplicates, without a shuffle.

    ``n_words`` and ``word_chars`` count the words and their code points, ``n_symbols`` counts markup characters, and
    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by repeated n-grams of ``ngram_size`` words. All counts are zero for null or empty text. The cost per
    document is that of sorting its words.
    """
    (words_column,) = unique_column_names(docs, "words")
    lines_with_words = F.filter(
        lines(text_column), lambda line: line.rlike(WORD_PATTERN)
    )
    counts = {
        "n_words": size(words_column),
        "word_chars": length(concat_ws("", words_column)),
        "n_symbols": regexp_count(empty_if_null(text_column), lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines_with_words,
            lambda doc_lines: size(doc_lines) - size(array_distinct(doc_lines)),
        ),
        "n_repeat_words": let(
            col(words_column),
            lambda doc_words: _count_repeated_words(doc_words, ngram_size),
        ),
    }
    with_words = docs.withColumn(words_column, words(text_column))
    return with_words.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    ).drop(words_column)


def _hashed_windows(doc_words: Column, n: int) -> Column:
    """Return a sorted array with one long per n-gram: its hash in the upper 32 bits and start index in the lower 32."""

    def pack_entry(word: Column, start: Column) -> Column:
        ngram_hash = F.hash(
            word, *(doc_words[start + offset] for offset in range(1, n))
        )
        return shiftleft(ngram_hash.cast("long"), 32).bitwiseOR(start.cast("long"))

    return sort_array(
        transform(
            F.slice(doc_words, 1, greatest(size(doc_words) - n + 1, lit(0))), pack_entry
        )
    )


def _candidate_duplicate_starts(entries: Column) -> Column:
    """Return the start indices of n-grams that share a hash with another, a superset of the repeated n-grams."""

    def has_duplicate_hash(entry: Column, i: Column) -> Column:
        prev_xor, next_xor = (entry.bitwiseXOR(get(entries, j)) for j in (i - 1, i + 1))
        return (shiftright(prev_xor, 32) == 0) | (shiftright(next_xor, 32) == 0)

    return transform(
        F.filter(entries, has_duplicate_hash),
        lambda entry: entry.bitwiseAND(2**32 - 1).cast("int"),
    )


def _count_repeated_words(doc_words: Column, n: int) -> Column:
    """Count the words covered by repeated n-grams. Hashing filters out most n-grams. The rest are serialized with
    their start index and sorted to make duplicates adjacent, so hash collisions never affect the count.
    """

    def serialize_ngram(start: Column) -> Column:
        return concat_ws(
            " ",
            *(doc_words[start + offset] for offset in range(n)),
            start.cast("string"),
        )

    def find_duplicates(entries: Column) -> Column:
        def keep_adjacent_duplicates(ngrams: Column) -> Column:
            return F.filter(
                entries,
                lambda _, i: ngrams[i].isin(get(ngrams, i - 1), get(ngrams, i + 1)),
            )

        return let(
            transform(entries, lambda entry: substring_index(entry, " ", n)),
            keep_adjacent_duplicates,
        )

    candidate_starts = let(_hashed_windows(doc_words, n), _candidate_duplicate_starts)
    entries = let(
        sort_array(transform(candidate_starts, serialize_ngram)), find_duplicates
    )
    starts = transform(
        entries, lambda entry: substring_index(entry, " ", -1).cast("int")
    )
    covered_indices = transform(
        starts, lambda start: array(*(start + offset for offset in range(n)))
    )
    return size(array_distinct(flatten(covered_indices)))
