import math
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from equilake.functions import codes, dates, numbers, text
from equilake.session import default_settings


@pytest.fixture(scope="module")
def evaluate(spark):
    def run(expression, schema, *rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return (
            spark.createDataFrame(rows, schema)
            .select(expression)
            .toArrow()[0]
            .to_pylist()
        )

    return run


def reference_parse_date(date_str):
    if date_str is None or not re.fullmatch("[0-9]{8}", date_str):
        return None
    try:
        return date(int(date_str[:4]), int(date_str[4:6]), int(date_str[6:]))
    except ValueError:
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_feed_date_handles_all_month_and_day_combinations(spark, evaluate, ansi):
    years = (0, 1, 999, 1000, 1582, 1900, 2000, 2023, 2024, 9999)
    inputs = [
        f"{year:04d}{mmdd:04d}" for year in years for mmdd in (*range(1400), 2501, 9999)
    ]
    with default_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(dates.parse_feed_date("s"), "s string", *inputs)
    assert parsed == [reference_parse_date(date_str) for date_str in inputs]


def test_parse_feed_date_returns_null_for_malformed_input(evaluate):
    inputs = [
        None,
        "",
        "None",
        "2024-01-15",
        "2024031",
        "020240115",
        "+0240115",
        "-0240115",
    ]
    inputs += [
        " 0240115",
        "0240115 ",
        "20240115 ",
        "20240115\n",
        "２０２４０１１５",
        "240115.0",
    ]
    assert set(evaluate(dates.parse_feed_date("s"), "s string", *inputs)) == {None}


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("0001122349 +-.\te", min_size=7, max_size=9), min_size=100))
def test_parse_feed_date_matches_python_reference(evaluate, inputs):
    parsed = evaluate(dates.parse_feed_date("s"), "s string", *inputs)
    assert parsed == [reference_parse_date(date_str) for date_str in inputs]


def test_fiscal_periods_differ_from_calendar_quarters(evaluate):
    days = [date(2020, month, 15) for month in range(1, 13)]
    assert evaluate(dates.fiscal_period("d"), "d date", *days) == [1] * 3 + [2] * 4 + [
        3
    ] * 4 + [4]


def test_period_end_defaults_to_year_end(evaluate):
    end_dates = evaluate(
        dates.period_end(F.lit(2020), F.col("p")), "p int", 1, 2, 3, 4, 0
    )
    assert [f"{end:%m%d}" for end in end_dates] == [
        "0331",
        "0630",
        "0930",
        "1231",
        "1231",
    ]


def test_first_announcement_skips_nulls(evaluate):
    end = date(2020, 3, 31)
    early = date(2020, 4, 25)
    late = date(2020, 4, 28)
    expression = dates.first_announcement(["a", "b", "c"], "e")
    rows = (late, None, early, end), (None, None, None, end)
    assert evaluate(expression, "a date, b date, c date, e date", *rows) == [early, end]


def test_converts_codes_without_trimming_or_changing_case(evaluate):
    assert evaluate(codes.to_table_id("c"), "c string", " a.b.SH", None) == [
        " a-b-SH",
        None,
    ]
    assert evaluate(codes.to_feed_code("c"), "c string", "a-b-SH") == ["a.b.SH"]
    assert evaluate(codes.exchange_suffix("c"), "c string", "a-b-sh", "X", "X-") == [
        "sh",
        "X",
        "",
    ]


def test_forecast_subject_formatting(evaluate):
    subject = text.forecast_subject(F.col("t"), F.col("a"), F.col("b"))
    rows = ("预增", 10.0, 20.5), (None, None, math.nan), ("%s", -math.inf, math.inf)
    assert evaluate(
        subject, "t string, a double, b double", *rows, ("", -1e-9, 1234567.0)
    ) == [
        "预增 (10.0000% - 20.5000%)",
        "None (nan% - nan%)",
        "%s (-inf% - inf%)",
        " (-0.0000% - 1234567.0000%)",
    ]


def test_character_bigrams_cover_full_text(evaluate):
    texts = ["", "a", "𠮷岚\n厂", "增长" * 5000]
    bigrams = evaluate(text.character_ngrams("s", 2), "s string", *texts)
    assert bigrams == [[s[i : i + 2] for i in range(len(s) - 1)] for s in texts]


def test_nan_and_infinity_are_neither_finite_nor_positive(evaluate):
    invalid = None, math.nan, math.inf, -math.inf
    assert evaluate(numbers.finite_or_null("x"), "x double", *invalid, 0.0) == [
        None
    ] * 4 + [0.0]
    assert evaluate(numbers.positive_or_null("x"), "x double", *invalid, 0.0, 2.0) == [
        None
    ] * 5 + [2.0]


def test_lower_middle(evaluate):
    arrays = [], [5], [1, 2, 3], [1, 2, 3, 4]
    assert evaluate(numbers.lower_middle(F.col("a")), "a array<int>", *arrays) == [
        None,
        5,
        2,
        2,
    ]
