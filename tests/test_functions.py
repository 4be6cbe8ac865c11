"""Tests comparing column expressions with plain Python equivalents. All malformed strings are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType, IntegerType, LongType

from tillbook.functions import dates, money, text
from tillbook.session import create_literal_df

hypothesis_settings = settings(
    max_examples=10, deadline=None, derandomize=True, database=None
)


def apply_to_values(spark, column_fn, values, data_type="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_maps(spark, column_fn, expected, data_type="string"):
    assert (
        dict(zip(expected, apply_to_values(spark, column_fn, expected, data_type)))
        == expected
    )


def test_parse_time_accepts_only_the_two_default_formats(spark, as_if_large):
    valid_cases = {
        "2026-05-19 17:31:31": datetime(2026, 5, 19, 17, 31, 31),
        "2025-3-9 2:30:0": datetime(2025, 3, 9, 2, 30),
        "08-06-2026": datetime(2026, 6, 8),
        "8-6-2026": datetime(2026, 6, 8),
        "29-02-2024": datetime(2024, 2, 29),
    }
    invalid_inputs = [
        *(
            None,
            "",
            "31-02-2026",
            "2026-05-19",
            "2026-05-19T17:31:31",
            "2026-05-19 24:00:00",
            "2026-05-19 1:1:60",
        ),
        *(
            "08/06/2026",
            " 08-06-2026",
            "08-06-2026\n",
            "8-6-26",
            "0000-01-01 00:00:00",
            "2026-05-19 17:31:31.5",
        ),
    ]
    assert_maps(spark, dates.parse_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_time_accepts_custom_format(spark):
    slash_format = dates.TimestampFormat(
        "M/d/yyyy", r"(\d\d?)/(\d\d?)/(\d{4})", "$3-$1-$2"
    )
    expected = {"6/8/2026": datetime(2026, 6, 8), "8-6-2026": None}
    assert_maps(spark, lambda value: dates.parse_time(value, [slash_format]), expected)


def test_calendar_months_between_ignores_day_of_month(spark):
    expected = {
        date(2025, 1, 5): 0,
        date(2025, 2, 1): 1,
        date(2026, 1, 30): 12,
        date(2024, 12, 31): -1,
    }
    assert_maps(
        spark,
        lambda day: dates.calendar_months_between(lit(date(2025, 1, 31)), day),
        expected,
        "date",
    )


@hypothesis_settings
@given(
    st.lists(st.text("abZÉéñЖж茶𐐨 \t\n '-_3.", max_size=12), min_size=30, max_size=60)
)
def test_strip_whitespace_and_title_case_match_python(spark, names):
    normalized = apply_to_values(
        spark, lambda name: text.title_case(text.strip_whitespace(name)), names
    )
    assert normalized == [name.strip().title() for name in names]


@hypothesis_settings
@given(st.lists(st.text("a@.. \n", max_size=7), min_size=50, max_size=100))
def test_valid_email_requires_single_at_sign_and_dot_inside_domain(spark, emails):
    def is_valid(email):
        parts = email.split("@")
        return len(parts) == 2 and parts[0] != "" and "." in parts[1][1:-1]

    assert apply_to_values(spark, text.is_valid_email, [*emails, None]) == [
        *map(is_valid, emails),
        False,
    ]


def test_title_case_is_idempotent_for_multi_character_uppercase(spark):
    assert_maps(
        spark, text.title_case, {"ßa": "Ssa", "Ssa": "Ssa", "MAß": "Maß", "": ""}
    )


def test_long_strings_are_processed_without_truncation(spark):
    emails = ["a@" + "." * 300_000 + "@", "a@" + "b" * 300_000 + ".c"]
    assert apply_to_values(spark, text.is_valid_email, emails) == [False, True]
    padded = " a" + " " * 300_000 + "b "
    assert apply_to_values(
        spark, lambda name: text.title_case(text.strip_whitespace(name)), [padded]
    ) == [padded.strip().title()]


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            LongType(),
            {
                "195.0": 195,
                "-7.00": -7,
                "9007199254740993.0": 2**53 + 1,
                "3.5": None,
                "1e3": None,
            },
        ),
        (
            IntegerType(),
            {
                "2147483647": 2**31 - 1,
                "2147483648": None,
                " 1": None,
                "+1": None,
                "": None,
            },
        ),
        (
            DecimalType(5, 2),
            {
                "2.675": Decimal("2.68"),
                "-2.675": Decimal("-2.68"),
                "999.995": None,
                ".5": None,
            },
        ),
    ],
)
def test_parse_number_returns_null_on_invalid_format_or_overflow(
    spark, data_type, expected
):
    assert_maps(spark, lambda value: text.parse_number(value, data_type), expected)


amounts = st.decimals(-(10**20), 10**20, places=6)


@hypothesis_settings
@given(st.lists(st.tuples(amounts, amounts), min_size=20, max_size=40))
def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark, pairs):
    edge_cases = [
        ("49996", "10000000"),
        ("5", "1000"),
        ("-5", "1000"),
        ("5", "-1000"),
        ("1", "0"),
    ]
    pairs = pairs + [
        (Decimal(numerator), Decimal(denominator))
        for numerator, denominator in edge_cases
    ]
    df = create_literal_df(
        spark, pairs, f"top {money.AMOUNT_TYPE}, bottom {money.AMOUNT_TYPE}"
    )
    with localcontext(prec=80):
        expected = [
            float((a / b).quantize(Decimal("0.01"), ROUND_HALF_UP)) if b else None
            for a, b in pairs
        ]
    assert [
        row[0] for row in df.select(money.rounded_ratio(df.top, df.bottom, 2)).collect()
    ] == expected
