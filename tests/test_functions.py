"""Edge-case tests for column expressions. All values are synthetic."""

import re
import unicodedata
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadloom.functions import dates, phones, rates, rules, text
from leadloom.plans.conversion.display import cell_text
from leadloom.settings import LABEL_FRAGMENTS
from tests.support import at

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def apply(spark, expression, values, data_type="string"):
    """Evaluate `expression` over a column `x` containing `values` and return the results."""
    df = spark.range(1).select(F.explode(F.lit(list(values))).alias("x"))
    return [
        row[0]
        for row in df.select(F.col("x").cast(data_type)).select(expression).collect()
    ]


def check(spark, expression, expected, data_type="string"):
    assert apply(spark, expression, expected, data_type) == list(expected.values())


def test_removes_control_characters_except_tabs_and_line_breaks(spark):
    expected = {"a\x00b\x0b\t\n\r\x1f\x7fĐ": "ab\t\n\r\x7fĐ", None: None}
    check(spark, text.remove_control_characters("x"), expected)


def test_only_text_columns_are_cleaned(spark):
    df = spark.createDataFrame([("a\x01", "b\x01", 1)], "a string, b string, n int")
    assert tuple(text.clean_text_columns(df, keep=["b"]).first()) == ("a", "b\x01", 1)


def test_shorten_label_strips_fragments_in_order_and_truncates_by_code_point(spark):
    expected = {
        "Shop_Consult-Demo_isbuy": "isbuy",
        "Fair_Shop_Booth_Shop_2024": "Fair_Booth_2024",
        "🎁" * 40: "🎁" * 40,
        "🎁" * 41: "🎁" * 37 + "...",
    }
    check(spark, text.shorten_label("x", LABEL_FRAGMENTS), expected)


@few_examples
@given(st.lists(st.text("aĐđỗỖư한̣́ \t\xa0 \x0b\x01", max_size=12), min_size=40))
def test_name_key_matches_python_reference(spark, names):
    def normalize_name(name):
        decomposed = unicodedata.normalize(
            "NFD", re.sub("[\x01\x0b]", "", name).lower()
        )
        unaccented = "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        )
        return " ".join(unaccented.replace("đ", "d").split())

    assert apply(spark, text.name_key("x"), names) == [
        normalize_name(name) for name in names
    ]


@few_examples
@given(st.lists(st.from_regex(r"\A(\+?84|0)?[048 ]{8,11}(\.0)?\n?\Z"), min_size=60))
def test_phone_normalization_matches_python_reference_and_is_idempotent(
    spark, raw_phones
):
    def normalize_phone(phone):
        digits = re.sub("[^0-9]", "", phone.removesuffix(".0"))
        if len(digits) == 11 and digits.startswith("84"):
            digits = "0" + digits[2:]
        if len(digits) == 9 and not digits.startswith("0"):
            digits = "0" + digits
        return (
            digits if len(digits) == 10 and digits[0] == "0" and int(digits) else None
        )

    expected = [normalize_phone(phone) for phone in raw_phones]
    assert apply(spark, phones.normal_phone("x"), raw_phones) == expected
    assert (
        apply(spark, phones.normal_phone(phones.normal_phone("x")), raw_phones)
        == expected
    )


def test_weeks_start_on_monday_across_year_boundaries(spark):
    expected = {
        "2024-01-07 23:59:59": date(2024, 1, 1),
        "2025-01-01": date(2024, 12, 30),
    }
    check(spark, dates.week_start("x"), expected, "timestamp_ntz")


def test_seconds_between_ignores_daylight_saving_time(spark):
    elapsed = dates.seconds_between("TIMESTAMP_NTZ '2024-03-10 02:30:00'", "x")
    check(spark, elapsed, {"2024-03-10 03:30:00.9": 3600}, "timestamp_ntz")


def test_round_to_second_rounds_half_up(spark):
    cases = {
        "2024-01-01 23:59:59.5": at("2024-01-02"),
        "1950-01-01 00:00:00.4": at("1950-01-01"),
    }
    check(spark, dates.round_to_second(F.col("x")), cases, "timestamp_ntz")


def test_parses_only_valid_dates_in_supported_formats(spark):
    valid = {
        "2024-02-29": at("2024-02-29"),
        "2024-03-10 02:30:00": at("2024-03-10 02:30"),
    }
    invalid = [
        "2023-02-29",
        "2024-1-1",
        " 2024-01-01",
        "2024-01-01\n",
        "2024-01-01T00:00:00",
    ]
    invalid += ["2024-01-01 24:00:00", "0000-01-01", "01/02/2024", ""]
    check(spark, dates.parse_timestamp(F.col("x")), valid | dict.fromkeys(invalid))


def test_decimal_formatting_uses_exact_binary_value(spark):
    formatted = cell_text("rate", F.col("x"))
    expected = {6.25: "6.2", 0.35: "0.3", 0.05: "0.1", 0.04: "0.0", 1234.0: "1234.0"}
    check(spark, formatted, expected | {0.0: "-", None: "-"}, "double")


def test_percentage_formatting_matches_python(spark):
    ratios_df = spark.range(40_000).selectExpr(
        "id % 50 AS part", "(id div 50 + 1) * 5 AS whole"
    )
    rows = ratios_df.select(
        "*", rates.format_decimal(rates.percent("part", "whole"))
    ).collect()
    assert all(
        formatted == f"{part / whole * 100:.1f}" for part, whole, formatted in rows
    )


def test_classify_correlation(spark):
    expected = {None: "undefined", -0.09: "none", -0.1: "negative", 0.1: "positive"}
    check(spark, rules.classify_correlation("x"), expected, "double")
