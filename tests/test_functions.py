"""Tests for column functions on typical values and edge cases."""

import hashlib
from datetime import date

import pytest
from pyspark.sql import functions as F

from orderlens.functions import hashing, numbers, orders, text, times
from orderlens.session import create_local_df


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, schema="x string"):
        rows = [value if isinstance(value, tuple) else (value,) for value in values]
        return [
            row[0]
            for row in create_local_df(spark, rows, schema).select(expression).collect()
        ]

    return evaluate_expression


def test_clean_text_trims_only_leading_and_trailing_unicode_whitespace(evaluate):
    actual = evaluate(text.clean_text("x", lower=True), ["\t A b\xa0\u2003", " ", None])
    assert actual == ["a b", "", None]


def test_normalize_name_converts_headers_to_snake_case(evaluate):
    headers = [" Order ID ", "A - B", "a    b", "\xa0Größe-EU\t", ""]
    expected = ["order_id", "a__b", "a__b", "größe_eu", ""]
    assert evaluate(text.normalize_name(F.col("x")), headers) == expected


def test_slug_replaces_slashes_and_spaces(evaluate):
    assert evaluate(text.slug("x"), ["cough / cold"]) == ["cough___cold"]


@pytest.mark.parametrize("count", [1, 7, 10])
def test_hash_category_uses_full_digest_modulo_label_count(evaluate, count):
    labels = [f"label {index}" for index in range(count)]
    names = [" Toys ", "Brand#1", "bebé", "FUSSPFLEGE\xa0"]
    digests = [hashlib.md5(name.strip().lower().encode()).digest() for name in names]
    expected = [labels[int.from_bytes(digest) % count] for digest in digests]
    actual = evaluate(hashing.hash_category("x", labels, "other"), [*names, "\t", None])
    assert actual == [*expected, "other", "other"]


def test_samples_match_rate_and_are_independent_across_salts(spark):
    in_sample_a, in_sample_b = (
        hashing.is_sampled("id", salt, 0.2, 1) for salt in ("a", "b")
    )
    rates = (
        spark.range(20_000)
        .agg(numbers.rate(in_sample_a), numbers.rate(in_sample_a & in_sample_b))
        .first()
    )
    assert tuple(rates) == pytest.approx((0.2, 0.04), abs=0.01)


def test_parse_number_accepts_finite_decimals_only(evaluate):
    valid_cases = {" 1.5 ": 1.5, "-.5": -0.5, "+2.": 2.0, "1E2": 100.0}
    invalid_inputs = [
        "12,50",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1\n",
        "١",
        ".",
        "",
        None,
    ]
    actual = evaluate(numbers.parse_number(F.col("x")), [*valid_cases, *invalid_inputs])
    assert actual == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_clip_preserves_nulls(evaluate):
    actual = evaluate(
        numbers.clip(F.col("x"), 0, 5), [-1.0, 3.0, 9.0, None], "x double"
    )
    assert actual == [0, 3, 5, None]


def test_ratios_are_null_where_undefined(evaluate):
    values = [(1, 4), (1, 0), (1, -2)]
    schema = "a int, b int"
    assert evaluate(numbers.safe_ratio("a", "b"), values, schema) == [0.25, None, -0.5]
    assert evaluate(numbers.positive_share("a", "b"), values, schema) == [
        0.25,
        None,
        None,
    ]


def test_durations_ignore_daylight_saving_and_count_completed_days(evaluate):
    intervals = [
        ("2024-01-01 18:00", "2024-01-03 06:00"),
        ("2024-03-10 02:30", "2024-03-11 02:30"),
        ("2024-03-10 02:30:00.000001", "2024-03-11 02:30"),
        ("not a date", "2024-01-01"),
    ]
    days = evaluate(times.elapsed("a", "b"), intervals, "a string, b string")
    assert days == [1.5, 1.0, pytest.approx(1 - 1 / 86400e6, abs=1e-15), None]
    assert evaluate(times.whole_days("a", "b"), intervals, "a string, b string") == [
        1,
        1,
        0,
        None,
    ]


def test_calendar_parts(evaluate):
    timestamp = times.parse_timestamp("x")
    sunday = ["2024-03-10 02:30:00"]
    parts = [
        times.calendar_part(timestamp, part)
        for part in ("year", "month", "weekday", "hour")
    ]
    assert evaluate(F.array(*parts), sunday) == [[2024, 3, 6, 2]]
    assert evaluate(times.month_start(timestamp), sunday) == [date(2024, 3, 1)]
    assert evaluate(times.month_label(times.month_start(timestamp)), sunday) == [
        "2024-03"
    ]
    assert evaluate(
        times.month_index(F.lit(date(2022, 12, 31)), timestamp), sunday
    ) == [15]


def test_order_status_predicates_differ_between_build_and_reports(evaluate):
    statuses = [
        "CANCELED",
        "canceled ",
        "Cancelled",
        "delivered\xa0",
        "delıvered",
        "",
        None,
    ]
    predicates = F.array(
        orders.is_marked_canceled(), orders.is_canceled(), orders.is_delivered()
    )
    assert evaluate(predicates, statuses, "order_status string") == [
        [True, True, False],
        [False, True, False],
        [False, True, False],
        [False, False, True],
        *[[False, False, False]] * 3,
    ]
