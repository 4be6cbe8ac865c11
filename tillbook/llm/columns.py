"""Text column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    replace,
    size,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Unlike ``lower``, this does not depend on the Unicode version or the locale."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column | str) -> Column:
    """Split on ASCII whitespace. A single-character split is about twice as fast as matching ``WORD_PATTERN``."""
    normalised = empty_if_null(text)
    for char in "\t\n\v\f\r":
        normalised = replace(normalised, lit(char), lit(" "))
    return array_remove(split(normalised, " "), "")


def word_count(text: Column | str) -> Column:
    """Return the number of ``words`` as a long."""
    return size(words(text)).cast("long")


def lines(text: Column | str) -> Column:
    """Split the text on line feeds."""
    return split(empty_if_null(text), "\n")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for each array element."""
    return transform(array(value), lambda x: body(x))[0]


def document_key(id_column: str, text_column: str) -> Column:
    """Build a compact, non-null join key that is equal for rows with the same id and text."""
    return struct(
        col(id_column).alias("id"),
        xxhash64(empty_if_null(text_column)).alias("text_hash"),
    )


def unique_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names, prefixed to avoid collisions with the columns of ``df``."""
    max_underscores = max(
        (len(name) - len(name.lstrip("_")) for name in df.columns), default=0
    )
    return ["_" * (max_underscores + 1) + name for name in base_names]
