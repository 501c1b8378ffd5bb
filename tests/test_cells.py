import re
from contextlib import suppress
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closecast.functions import cells
from closecast.functions.numbers import (
    safe_divide,
    round_to,
    round_to_integer,
    truncated,
)
from tests.support import create_df

WHITESPACE = " \t\n\r\x0b\x85\xa0\u2003\u3000"


def parse_cells(spark, texts, parse_expr):
    df = create_df(spark, "cell string", [(text,) for text in texts])
    return dict(df.select("cell", parse_expr).collect())


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (
            {},
            {
                "12": 12,
                " -0.5\xa0": -0.5,
                "+7": 7,
                "7,5": 0,
                "nan": 0,
                "1d": 0,
                "": 0,
                None: 0,
            },
        ),
        (
            {"default": None},
            dict.fromkeys(["1e3", ".5", "5.", "1.1234567", "1" * 13, "٣", "1 2"]),
        ),
        ({"comma": True, "default": 1}, {"0,75": 0.75, "": 1, "abc": 1, "1.234,5": 1}),
    ],
)
def test_number_parsing_follows_sheet_rules(spark, rules, expected):
    assert parse_cells(spark, expected, cells.number("cell", **rules)) == expected


def test_parse_iso_date_accepts_only_valid_dates(spark):
    expected = {"2024-02-29": date(2024, 2, 29), "\xa02026-10-21\n": date(2026, 10, 21)}
    expected |= dict.fromkeys(
        ["2026-02-30", "2026-1-5", "2026-10-21T00", "0000-01-01", "", None]
    )
    assert parse_cells(spark, expected, cells.parse_iso_date("cell")) == expected


def test_parse_iso_date_rejects_malformed_variants(spark):
    # Synthetic inputs: ISO dates with up to two corrupted characters.
    texts = {"2024-02-29", "0001-01-01"}
    for _ in range(2):
        texts |= {
            t[:i] + c + t[i + 1 :]
            for t in texts
            for i in range(10)
            for c in "01-+T \0:٣"
        }

    def parse_date(text):
        with suppress(ValueError):
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )

    assert parse_cells(spark, texts, cells.parse_iso_date("cell")) == {
        text: parse_date(text) for text in texts
    }


def test_holiday_dates_are_parsed_day_first(spark):
    expected = {"1/8/2025": date(2025, 8, 1), " 09/10/2026 ": date(2026, 10, 9)}
    expected |= dict.fromkeys(
        ["31/02/2026", "1/8/25", "2025-08-01", "1/8/2025 10:00", None]
    )
    assert parse_cells(spark, expected, cells.parse_day_first_date("cell")) == expected


def test_parse_timestamp_accepts_time_in_dst_gap(spark):
    expected = {
        "2026-09-06 00:30:00": datetime(2026, 9, 6, 0, 30),
        "2026-09-06 24:00:00": None,
    }
    assert parse_cells(spark, expected, cells.parse_timestamp("cell")) == expected


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(WHITESPACE + "0123456789.,-é\u200b", max_size=6),
        min_size=40,
        max_size=80,
    )
)
def test_strip_and_number_parsing_match_python_reference(spark, texts):
    parse_expr = F.struct(cells.strip("cell"), cells.number("cell", default=None))
    for text, (stripped, number) in parse_cells(spark, texts, parse_expr).items():
        assert stripped == text.strip(WHITESPACE)
        assert number == (
            Decimal(stripped) if re.fullmatch(r"-?\d+(\.\d+)?", stripped) else None
        )


def test_ties_round_to_even_and_fractions_truncate_toward_zero(spark):
    value = F.col("cell").cast("double")
    rounded_and_truncated = F.array(round_to_integer(value), truncated(value))
    expected = {"2.5": [2, 2], "3.5": [4, 3], "-2.5": [-2, -2], "-2.7": [-3, -2]}
    assert parse_cells(spark, expected, rounded_and_truncated) == expected


def test_results_are_never_infinite_or_negative_zero(spark):
    row = (
        spark.range(1)
        .select(safe_divide(F.lit(1), "id"), round_to(F.lit(-0.001), 2))
        .first()
    )
    assert list(map(str, row)) == ["None", "0.0"]
