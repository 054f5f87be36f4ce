"""Tests for column expressions against Python's built-in string, date and decimal handling."""

import hashlib
import math
import random
import re
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartlake.functions import numbers, text, times
from cartlake.runtime import create_small_dataframe
from tests.helpers import collect_sorted_rows, collect_column

few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)


def texts(alphabet):
    return st.lists(st.text(alphabet, max_size=12), min_size=60, max_size=60)


def apply_column_function(spark, function, inputs, data_type="string"):
    input_df = create_small_dataframe(
        spark, [(value,) for value in inputs], f"x {data_type}"
    )
    return collect_column(input_df.select(function(F.col("x")).alias("y")), "y")


def assert_function_outputs(spark, function, cases):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases), strict=True))
        == cases
    )


@few_examples
@given(names=texts("abZÉéñßǆ中3 '-_\t\u0301😊"))
def test_title_case_matches_python(spark, names):
    assert apply_column_function(spark, text.title_case, names) == [
        name.title() for name in names
    ]


@few_examples
@given(descriptions=texts("<>a \n$\\"))
def test_strip_tags_matches_reference_regex(spark, descriptions):
    expected = [re.sub("<[^>]+>", "", description) for description in descriptions]
    assert apply_column_function(spark, text.strip_tags, descriptions) == expected


def test_strip_tags_scales_to_many_unclosed_tags(spark):
    assert apply_column_function(spark, text.strip_tags, ["<b>" + "<" * 1_000_000]) == [
        "<" * 1_000_000
    ]


@few_examples
@given(padded=texts(text.WHITESPACE + "ab\u200b"))
def test_strip_whitespace_matches_python(spark, padded):
    assert apply_column_function(spark, text.strip_whitespace, padded) == [
        value.strip() for value in padded
    ]


def test_mask_hashes_text_without_normalization(spark):
    # Synthetic email address.
    email = " Ann@Shop.example"
    assert_function_outputs(
        spark,
        text.mask,
        {email: hashlib.sha256(email.encode()).hexdigest(), None: None},
    )


def test_decode_utf8_replaces_invalid_bytes(spark):
    # Synthetic, deliberately corrupted bytes.
    content = b"\xef\xbb\xbfa\xffb"
    assert apply_column_function(spark, text.decode_utf8, [content], "binary") == [
        "a\ufffdb"
    ]


def test_parse_amount_accepts_only_decimal_numbers(spark):
    valid = {
        "1,234.56": 1234.56,
        "\t-.5\xa0": -0.5,
        "+7.": 7.0,
        "1E3": 1000.0,
        "0.12345": 0.12345,
    }
    invalid = [
        "12d",
        "1f",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        "1 2",
        ".",
        "१२",
        "",
        None,
    ]
    assert_function_outputs(
        spark, lambda x: numbers.parse_amount(x, ","), valid | dict.fromkeys(invalid)
    )


def test_money_sums_are_exact_in_any_order(spark):
    rng = random.Random(1)
    amounts = [Decimal(rng.randrange(-(10**5), 10**7)) / 100 for _ in range(3000)]
    amounts_df = create_small_dataframe(
        spark, [(n % 9, float(a)) for n, a in enumerate(amounts)], "g int, x double"
    )
    amount_col = F.col("x")
    aggregated_df = (
        amounts_df.repartition(5)
        .groupBy("g")
        .agg(numbers.money_sum(amount_col), numbers.money_mean(amount_col))
    )
    totals = [(g, Fraction(sum(amounts[g::9])), len(amounts[g::9])) for g in range(9)]
    assert collect_sorted_rows(aggregated_df) == [
        (g, float(total), float(total / n)) for g, total, n in totals
    ]


@pytest.mark.parametrize(
    "amounts", [[1e-7, 2e-7], [1e40, 1e40], [0.123456789, 1.0], [math.inf]]
)
def test_money_sums_preserve_very_small_and_very_large_amounts(spark, amounts):
    [total] = apply_column_function(spark, numbers.money_sum, amounts, "double")
    assert total == pytest.approx(sum(amounts), rel=1e-12, abs=0)


def test_ratios_round_half_to_even_at_four_decimals(spark):
    rounded_df = spark.range(10_000).selectExpr(
        "id", "bround((2 * id + 1) / 20000, 4) AS rounded"
    )
    assert collect_sorted_rows(rounded_df) == [
        (n, (n + n % 2) / 10_000) for n in range(10_000)
    ]


def test_parse_iso_date_is_strict(spark):
    invalid = [
        "2023-02-29",
        "2024-3-5",
        " 2024-03-05",
        "2024-03-05\n",
        "2024",
        "0000-01-01",
        "",
        None,
    ]
    assert_function_outputs(
        spark,
        times.parse_iso_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_parse_mixed_date_accepts_three_formats(spark):
    equivalent_dates = [
        "05-03-2024",
        "5-3-2024",
        "2024-03-05",
        "2024-3-5",
        "03/05/2024",
        "3/5/2024",
    ]
    invalid = [
        "31-02-2024",
        "13/01/2024",
        "05-03-24",
        "2024/03/05",
        "2024.03.05",
        "5-3/2024",
        "",
    ]
    cases = dict.fromkeys(equivalent_dates, date(2024, 3, 5)) | dict.fromkeys(invalid)
    assert_function_outputs(spark, times.parse_mixed_date, cases)


def test_parses_epoch_seconds_and_iso_timestamps(spark):
    instant = datetime(2023, 11, 14, 22, 13, 20)
    equivalent_timestamps = [
        "1700000000",
        "1.7e9",
        "2023-11-14T22:13:20",
        "2023-11-14 22:13:20Z",
    ]
    equivalent_timestamps += [
        "2023-11-15T03:43:20+05:30",
        "2023-11-14T14:13:20-0800",
        "2023-11-14T23:13:20+01",
    ]
    invalid = [
        "1000000000",
        "2024",
        "-5",
        "1700000000000",
        "253402300800",
        "2023-02-30T00:00:00",
    ]
    invalid += [
        "2023-11-14T25:00:00",
        "9999-12-31T23:00:00-05:00",
        "2023-11-14 PST",
        "NaT",
        "now",
        "",
    ]
    edge_cases = {
        "1700000000.000001": instant.replace(microsecond=1),
        "2023-11-14T22:13:20.123456789": instant.replace(microsecond=123456),
        "2023-11-14": datetime(2023, 11, 14),
        "2023-11-14T22:13Z": instant.replace(second=0),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "253402300799": datetime(9999, 12, 31, 23, 59, 59),
    }
    assert_function_outputs(
        spark,
        lambda x: times.to_utc_timestamp_ntz(times.parse_epoch_or_iso_timestamp(x)),
        dict.fromkeys(equivalent_timestamps, instant)
        | dict.fromkeys(invalid)
        | edge_cases,
    )


def test_parse_batch_timestamp_uses_utc(spark):
    invalid = ["20240230_020000", "20240201_250000", "2024021_020000", "stream_1", ""]
    cases = {"20240201_020000": datetime(2024, 2, 1, 2)} | dict.fromkeys(invalid)
    assert_function_outputs(spark, times.parse_batch_timestamp, cases)


def test_parse_batch_timestamp_handles_boundary_values(spark):
    invalid = [
        "20240201_240000",
        "20240201_236000",
        "20240201_235960",
        "00000101_000000",
        None,
    ]
    cases = {
        "00010101_000000": datetime(1, 1, 1),
        "19691231_235959": datetime(1969, 12, 31, 23, 59, 59),
        "20240229_192837": datetime(2024, 2, 29, 19, 28, 37),
        "99991231_235959": datetime(9999, 12, 31, 23, 59, 59),
    } | dict.fromkeys(invalid)
    date_cases = {
        batch_id: timestamp and timestamp.date()
        for batch_id, timestamp in cases.items()
    }
    assert_function_outputs(
        spark,
        lambda x: times.to_utc_timestamp_ntz(times.parse_batch_timestamp(x)),
        cases,
    )
    assert_function_outputs(
        spark, lambda x: times.utc_date(times.parse_batch_timestamp(x)), date_cases
    )
