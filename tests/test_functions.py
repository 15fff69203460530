"""Test cleansing, parsing and arithmetic against hand-computed results. Malformed inputs are synthetic."""

import sys
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.types import DecimalType

from reelhouse.functions import numeric, parsing, text, times
from reelhouse.model.batches import Batch, batch_id_from_time
from tests.support import evaluate_expression, session_settings, create_df


def assert_expression_results(spark, column_fn, cases, data_type="string"):
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, column_fn, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_whitespace_matches_python_isspace():
    assert text.WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_clean(spark):
    cases = {
        " a\u3000": "a",
        "\x1f\xa0": None,
        " nan ": None,
        "NaN": "NaN",
        "\u200ba": "\u200ba",
        "a  b": "a  b",
        None: None,
    }
    assert_expression_results(spark, text.clean, cases)


def test_truncation_counts_code_points_and_does_not_trim_again(spark):
    assert_expression_results(
        spark,
        text.clean_and_cut,
        {"😀" * 300: "😀" * 255, " " + "a" * 254 + " b": "a" * 254 + " "},
    )


def test_only_trailing_carriage_returns_are_dropped(spark):
    assert_expression_results(
        spark,
        text.drop_trailing_crs,
        {"\ra\r\r": "\ra", "a\r\n": "a\r\n", "a \r": "a ", None: None},
    )


def test_spaces_and_newlines_are_not_missing_values(spark):
    assert_expression_results(
        spark,
        text.is_missing,
        {None: True, "": True, "\r\r": True, " ": False, "\r\n": False, "\n": False},
    )


def test_null_tokens_require_exact_match(spark):
    assert_expression_results(
        spark,
        text.null_if_token,
        {"NA": None, "": None, " NA": " NA", "Null": "Null", "007": "007"},
    )


def test_parse_count(spark, either_ansi_mode):
    valid = {
        "10K": 10_000,
        "2.7M": 2_700_000,
        "1b": 10**9,
        " 1.5 k ": 1_500,
        "1,234": 1_234,
        "3,5K": 35_000,
        "1e3": 1_000,
    }
    truncated = {
        "4.1M": 4_099_999,
        "32.3K": 32_299,
        "-0.5": 0,
        "-1000": -1_000,
        ".5": 0,
        "9.": 9,
    }
    limits = {
        "9223372036854775807": None,
        "9223372036854774784": 2**63 - 1024,
        "-9223372036854775808": -(2**63),
    }
    missing = dict.fromkeys([None, "", " \r"], 0)
    invalid = dict.fromkeys(
        [
            "K",
            ",",
            "1KK",
            "1K,",
            "nan",
            "inf",
            "1d",
            "0x1p4",
            "1_000",
            "٤٢",
            "1e30",
            "1\u212a",
        ]
    )
    assert_expression_results(
        spark, parsing.parse_count, valid | truncated | limits | missing | invalid
    )


def test_parse_decimal(spark, either_ansi_mode):
    valid = {
        "150.5": "150.50",
        " +40.125 ": "40.13",
        "-2.675": "-2.68",
        "1.2e2": "120",
        "9999999999.994": "9999999999.99",
    }
    zero = dict.fromkeys(
        [None, "", "\r", "0e99", "1e-999999999", "0.004999999999999999999"], "0"
    )
    invalid = dict.fromkeys(
        [" ", "1K", "1,200", "9d", "9999999999.995", "1e999999999", "1e2147483647"]
    )
    cases = {raw: Decimal(value) for raw, value in (valid | zero).items()} | invalid
    assert_expression_results(
        spark, lambda value: parsing.parse_decimal(value, DecimalType(12, 2)), cases
    )


def test_sign_is_checked_before_rounding(spark):
    assert_expression_results(
        spark,
        parsing.is_negative_number,
        {"-0.001": True, "-1e-999": True, "-0.0": False, "-0e5": False},
    )


def test_parse_timestamp(spark, either_ansi_mode):
    valid = {
        "2019-11-19 06:00:00.000": datetime(2019, 11, 19, 6),
        " 2024-03-10T02:30:00.000001\r": datetime(2024, 3, 10, 2, 30, 0, 1),
        "2024-02-29": datetime(2024, 2, 29),
    }
    invalid = [
        "",
        None,
        "2019",
        "2023-02-29",
        "11/19/2019",
        "2019-11-19 06:00",
        "2019-11-19 24:00:00",
    ]
    invalid += [
        "2019-11-19 23:59:60",
        "2019-11-19 06:00:00+02:00",
        "2019-11-19 06:00:00.1234567",
    ]
    assert_expression_results(
        spark, parsing.parse_timestamp, valid | dict.fromkeys(invalid)
    )


def test_parse_timestamp_rejects_out_of_range_years(spark):
    cases = {
        f"{year}-01-01": datetime(year, 1, 1) if 1678 <= year <= 2261 else None
        for year in range(1000, 3000)
    }
    assert_expression_results(spark, parsing.parse_timestamp, cases)


def test_parse_flag(spark):
    assert_expression_results(
        spark,
        parsing.parse_flag,
        {"True": True, " TRUE\n": True, "1": False, "yes": False, None: False},
    )


def test_parse_age(spark, either_ansi_mode):
    valid = {
        "3 weeks ago": timedelta(weeks=3),
        "1 MONTH ago (Edited)": timedelta(30),
        "999 year ago": timedelta(364_635),
    }
    invalid = dict.fromkeys(
        [
            "1000 days ago",
            "a day ago",
            "1 wee\u212a ago",
            "1 day ago\n",
            "1  day ago",
            None,
        ]
    )
    assert_expression_results(spark, parsing.parse_age, valid | invalid)


@given(
    st.lists(
        st.tuples(st.integers(0, 2**63 - 1), st.integers(0, 2**63 - 1)),
        min_size=50,
        max_size=100,
    )
)
@example(
    [
        (4_999_999, 10**11),
        (1, 32),
        (1, 0),
        (0, 0),
        (10**6, 1),
        (19_999_999_999, 20_000),
        (10**14 - 1, 2 * 10**18),
    ]
)
def test_ratio_avoids_double_rounding(spark, pairs):
    def reference_ratio(numerator, denominator):
        unscaled = (
            int(Fraction(numerator, denominator) * 10**4 + Fraction(1, 2))
            if denominator
            else 10**10
        )
        return Decimal(unscaled).scaleb(-4) if unscaled < 10**10 else None

    ratio = numeric.rounded_ratio(
        numeric.widen_to_decimal("n"), numeric.widen_to_decimal("d"), DecimalType(10, 4)
    )
    for numerator, denominator, result in (
        create_df(spark, "n bigint, d bigint", pairs).select("*", ratio).collect()
    ):
        assert result == reference_ratio(numerator, denominator)


def test_time_functions_ignore_daylight_saving(spark):
    dst_gap = datetime(2024, 3, 10, 2, 30, 0, 999_999)
    assert_expression_results(
        spark, times.format_seconds, {dst_gap: "2024-03-10 02:30:00"}, "timestamp_ntz"
    )
    assert_expression_results(
        spark,
        times.week_start,
        {dst_gap: date(2024, 3, 4), datetime(2024, 3, 11): date(2024, 3, 11)},
        "timestamp_ntz",
    )
    midnight = times.timestamp_literal(datetime(2024, 3, 10))
    assert_expression_results(
        spark,
        lambda end: times.seconds_between(midnight, end),
        {datetime(2024, 3, 11): 86_400},
        "timestamp_ntz",
    )


def test_batch_ids_match_between_python_and_spark(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 2, 30, 0, 250_000),
        datetime(2020, 10, 20, 0, 0, 0, 1),
    ]
    assert_expression_results(
        spark,
        batch_id_from_time,
        {ts: Batch.from_time(ts).id for ts in timestamps},
        "timestamp_ntz",
    )
