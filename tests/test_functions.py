"""Tests for column expressions."""

import struct
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from keytide.functions import clock, text
from keytide.functions.amounts import sum_amounts
from keytide.functions.integers import multiply_int32
from keytide.functions.wire import from_bytes, to_bytes


def apply_column_function(spark, function, values, value_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {value_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def test_tokenizers_differ_only_in_empty_token_handling(spark):
    lines = ["A  b  ", "", " ", "  x\t", None]
    assert apply_column_function(spark, text.all_words, lines) == [
        ["a", "", "b", "", ""],
        [""],
        ["", ""],
        ["", "", "x\t"],
        None,
    ]
    assert apply_column_function(spark, text.trimmed_words, lines) == [
        ["a", "", "b"],
        [""],
        None,
        ["", "", "x\t"],
        None,
    ]
    assert apply_column_function(spark, text.nonempty_words, lines) == [
        ["a", "b"],
        [],
        [],
        ["x\t"],
        None,
    ]


def test_lowercasing_follows_unicode_rules(spark):
    line = "İI ΟΔΟΣ ẞ ÉÉ"
    assert apply_column_function(spark, text.all_words, [line]) == [
        line.lower().split(" ")
    ]


def test_lowercasing_is_independent_of_jvm_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert apply_column_function(spark, text.all_words, ["TITLE É"]) == [
            ["title", "é"]
        ]
    finally:
        locale.setDefault(original_locale)


def test_multiply_int32_wraps_on_overflow(spark):
    tripled = apply_column_function(
        spark,
        lambda number: multiply_int32(number, 3),
        [7, 10**9, -(2**31), 2**31 - 1],
        "int",
    )
    assert tripled == [21, -1294967296, -(2**31), 2**31 - 3]


def test_date_and_window_functions_handle_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(1970, 1, 1, tzinfo=UTC),
    ]
    assert apply_column_function(spark, clock.utc_date, timestamps, "timestamp") == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]
    assert apply_column_function(spark, clock.utc_hour, timestamps, "timestamp") == [
        23,
        0,
    ]
    window_size = timedelta(milliseconds=20)
    hop = timedelta(milliseconds=10)
    assert apply_column_function(
        spark,
        lambda epoch_ms: clock.hopping_window_starts(epoch_ms, window_size, hop),
        [-1, 10],
        "bigint",
    ) == [[-10, -20], [10, 0]]


def test_sum_amounts_avoids_rounding_error_and_overflow(spark):
    assert apply_column_function(
        spark, sum_amounts, [0.1, 9e17, 0.2, 1e300, -9e17, -1e300, None], "double"
    ) == [0.3]


@pytest.mark.parametrize(
    ("wire_type", "layout", "values"),
    [
        ("int", ">i", [0, -1, 2**31 - 1, -(2**31)]),
        ("bigint", ">q", [0, -1, 2**63 - 1, -(2**63)]),
        ("double", ">d", [0.0, -1.5, 5e-324, 2e23, float("inf")]),
    ],
)
def test_wire_encoding_is_big_endian_and_round_trips(spark, wire_type, layout, values):
    encoded = apply_column_function(
        spark, lambda value: to_bytes(value, wire_type), [*values, None], wire_type
    )
    assert encoded == [*(struct.pack(layout, value) for value in values), None]
    assert apply_column_function(
        spark, lambda data: from_bytes(data, wire_type), encoded, "binary"
    ) == [*values, None]


def test_from_bytes_rejects_invalid_length(spark):
    with pytest.raises(PySparkException, match="takes 8 bytes"):
        apply_column_function(
            spark, lambda data: from_bytes(data, "bigint"), [b"1234"], "binary"
        )
