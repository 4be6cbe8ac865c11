"""String cleaning and validation. Every regex runs in linear time in the length of the input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    greatest,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    rpad,
    substr,
    substring_index,
    transform,
    upper,
    when,
)
from pyspark.sql.types import DataType, IntegralType

_SPACE = r"\p{IsWhite_Space}"
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

# Exactly one "@", a non-empty local part, and a domain containing a dot with text on both sides.
_EMAIL = r"\A[^@]++@[^@][^@.]*+\.[^@]++\z"


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` would leave tabs, newlines and non-breaking spaces."""
    return regexp_replace(text, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def title_case(text: Column) -> Column:
    """Capitalize every run of cased letters: ``d'ara 3d`` becomes ``D'Ara 3D``, whereas ``initcap`` gives ``D'ara``."""

    def capitalize(word: Column) -> Column:
        # Uppercasing can expand a letter into several (U+00DF becomes SS); keep only the first in uppercase.
        upper_initial = upper(left(word, lit(1)))
        rest = concat(substr(upper_initial, lit(2)), substr(word, lit(2)))
        return concat(left(upper_initial, lit(1)), lower(rest))

    words = regexp_extract_all(text, lit(f"[{_CASED}]*+[^{_CASED}]*+"), 0)
    return array_join(transform(words, capitalize), "")


def is_valid_email(email: Column) -> Column:
    """Check whether the untrimmed value matches the email pattern. Null input returns false."""
    return coalesce(email.rlike(_EMAIL), lit(False))


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse plain decimal notation as ``data_type``, returning null for other formats and on overflow.

    Integral types accept ``41.0``, as written by tools that store IDs as floats, but not ``41.5``. Decimal types
    round half away from zero.
    """
    if isinstance(data_type, IntegralType):
        return when(
            text.rlike(r"\A-?\d++(?:\.0++)?\z"),
            substring_index(text, ".", 1).try_cast(data_type),
        )
    return when(text.rlike(r"\A-?\d++(?:\.\d++)?\z"), text.try_cast(data_type))


def parse_number_lenient(text: Column, data_type: DataType) -> Column:
    """Parse like ``parse_number``, but also accept surrounding whitespace, a plus sign and scientific notation."""
    number = regexp_extract(
        text, r"\A\s*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,3})?)\s*+\z", 1
    )
    if isinstance(data_type, IntegralType):
        decimal_value = number.try_cast("decimal(38,18)")
        number = when(decimal_value % 1 == 0, decimal_value)
    return coalesce(parse_number(text, data_type), number.try_cast(data_type))


def format_plain_decimal(number: Column) -> Column:
    """Format a double at full precision, avoiding Spark's scientific notation (``1.0E7``, ``5.0E-4``)."""
    text = F.abs(number).cast("string")
    exponent = substring_index(text, "E", -1).try_cast("int")
    digits = regexp_replace(text, r"\.|0*E.*", "")
    small_text = concat(lit("0."), repeat(lit("0"), -exponent - 1), digits)
    padded = rpad(digits, greatest(length(digits), exponent + 2), "0")
    large_text = concat(
        left(padded, exponent + 1), lit("."), substr(padded, exponent + 2)
    )
    signed = concat(
        when(number < 0, "-").otherwise(""),
        when(exponent < 0, small_text).otherwise(large_text),
    )
    return when(text.contains("E"), signed).otherwise(number.cast("string"))
