"""Tests for decoding and encoding values. The malformed JSON is synthetic test data."""

import json
import math
import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from keytide.formats.base import get_rejected_records
from keytide.formats.json_object import Field, JsonFormat
from keytide.formats.payloads import (
    INTEGER,
    READING,
    REQUIRED_READING,
    SALE,
    NULLABLE_READING,
)
from tests.feeding import collect_in_log_order, create_records

MALFORMED = "malformed"


def decode_values(spark, value_format, values) -> list:
    """Decode each raw value, returning its typed value, None for a tombstone, or MALFORMED."""
    parsed_df = value_format.parse(
        create_records(spark, [("key", value) for value in values])
    )
    return [
        MALFORMED if error else value
        for value, error in collect_in_log_order(parsed_df, "value", "problem")
    ]


def parse_sale_in_python(payload: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        sale = json.loads(payload or "null", parse_constant=reject_constant)
    except ValueError:
        return MALFORMED
    if not isinstance(sale, dict):
        return None if sale is None else MALFORMED
    country = sale.get("country", "")
    amount = sale.get("amount", 0.0)
    if not isinstance(country, str | None) or type(amount) not in (
        int,
        float,
        type(None),
    ):
        return MALFORMED
    return (
        MALFORMED
        if amount in (math.inf, -math.inf)
        else (country, amount and float(amount))
    )


def encode_sales(spark, sales) -> list[str]:
    sales_df = spark.createDataFrame(sales, "country string, amount double")
    return [
        row[0]
        for row in sales_df.select(SALE.encode(F.struct("country", "amount"))).collect()
    ]


def test_sale_decoding_distinguishes_defaults_nulls_tombstones_and_malformed_values(
    spark,
):
    cases = {
        '{"country":"peru", "amount":1.5}': ("peru", 1.5),
        ' {\n"amount" : 2e1 ,"country":"a\\u00e9\\"" }\n': ('aé"', 20.0),
        '{"country":" :,} ","amount" : -7 }': (" :,} ", -7.0),
        '{"tip":{"amount":1},"Amount":2}': ("", 0.0),
        '{"country":null,"amount":null}': (None, None),
        **dict.fromkeys([None, "", "null", " null\n"]),
        **dict.fromkeys(
            [" ", "{'amount':1}", '{"amount":"1"}', '{"amount":NaN}', '{"amount":01}'],
            MALFORMED,
        ),
        **dict.fromkeys(
            ['{"country":1}', "[{}]", "{} x", "{}{}", "{}]", "{},{}", '{"amount":1,}'],
            MALFORMED,
        ),
    }
    assert decode_values(spark, SALE, cases) == list(cases.values())


def test_fuzzed_sale_decoding_matches_python_parser(spark):
    rng = random.Random(3)
    valid_payloads = [
        '{"country":"peru","amount":10.25}',
        '{"amount": -3, "x": [1, {"y": null}], "country": "\\n"}',
        "null",
    ]
    fuzzed_payloads = []
    for _ in range(20_000):
        payload = rng.choice(valid_payloads)
        for _ in range(rng.randrange(1, 3)):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos]
                + rng.choice(["", *'{}[]",:\\ \t\n\v.-+e0/é'])
                + payload[pos + rng.randrange(2) :]
            )
        fuzzed_payloads.append(payload)
    assert decode_values(spark, SALE, fuzzed_payloads) == [
        parse_sale_in_python(payload) for payload in fuzzed_payloads
    ]


def test_readings_reject_missing_station_and_non_int64_timestamp(spark):
    cases = {
        '{"station":"s","temperature":25,"timestamp":9223372036854775807}': (
            "s",
            25.0,
            2**63 - 1,
        ),
        '{"station":"","temperature":null}': ("", 0.0, 0),
        '{"station":"s","timestamp":9223372036854775808}': MALFORMED,
        '{"station":"s","timestamp":1.5}': MALFORMED,
        '{"station":null}': MALFORMED,
        "{}": MALFORMED,
    }
    assert decode_values(spark, READING, cases) == list(cases.values())


def test_parse_errors_report_cause(spark):
    parsed_df = READING.parse(
        create_records(
            spark,
            [("k", "oops"), ("k", "{}"), ("k", '{"station":"s","temperature":"x"}')],
        )
    )
    assert collect_in_log_order(parsed_df, "problem") == [
        ("not a JSON object",),
        ("station is missing",),
        ("temperature is not a double",),
    ]


def test_missing_field_and_tombstone_handling_depends_on_format(spark):
    values = ['{"station":"s","temperature":null}', "null"]
    assert decode_values(spark, READING, values) == [("s", 0.0, 0), None]
    assert decode_values(spark, NULLABLE_READING, values) == [("s", None, None), None]
    assert decode_values(spark, REQUIRED_READING, values) == [("s", 0.0, 0), MALFORMED]


def test_fast_path_matches_full_json_parser(spark):
    mixed_format = JsonFormat(
        (
            Field("a", "double"),
            Field("b", "string"),
            Field("c", "bigint"),
            Field("d", "string"),
        )
    )
    payloads = [
        '{"a":1.25E7,"b":",:}","c":-3,"d":""}',
        '{ "a": 0, "b": "é:", "c": 999999999999999999, "d": " " }',
    ]
    expected = [tuple(json.loads(payload).values()) for payload in payloads]
    assert (
        decode_values(spark, mixed_format, payloads)
        == decode_values(spark, mixed_format, [f"\n{payload}" for payload in payloads])
        == expected
    )


def test_malformed_record_fast_path_matches_full_parse(spark):
    values = [
        None,
        "",
        "{",
        '{"station":"s","temperature":1,"timestamp":1}',
        '{"station":"s"}',
        '{"station":1}',
    ]
    records_df = create_records(spark, [("k", value) for value in values])
    for value_format in (READING, REQUIRED_READING):
        assert collect_in_log_order(
            value_format.malformed(records_df)
        ) == collect_in_log_order(get_rejected_records(value_format.parse(records_df)))


@pytest.mark.parametrize(("name", "field_type"), [("a", "boolean"), ('a"b', "string")])
def test_unsupported_field_name_or_type_is_rejected(name, field_type):
    with pytest.raises(ValueError, match="field"):
        Field(name, field_type)


def test_integer_parsing_is_strict(spark):
    cases = {
        "+007": 7,
        "-0": 0,
        "-2147483648": -(2**31),
        "0" * 500 + "1": 1,
        None: None,
    }
    cases |= dict.fromkeys(
        ["", " 1", "1\n", "2147483648", "1.0", "+", "--1", "١"], MALFORMED
    )
    assert decode_values(spark, INTEGER, cases) == list(cases.values())


def test_encoding_is_compact_and_keeps_null_fields(spark):
    sales = [
        ("peru", 7.0),
        (None, None),
        ('["\\\n\x01é/]', 1.25e7),
        ("", 0.00099),
        ("😀", 2e23),
    ]
    assert encode_sales(spark, sales) == [
        '{"country":"peru","amount":7.0}',
        '{"country":null,"amount":null}',
        '{"country":"[\\"\\\\\\n\\u0001é/]","amount":1.25E7}',
        '{"country":"","amount":9.9E-4}',
        '{"country":"😀","amount":2.0E23}',
    ]


def test_amounts_use_shortest_round_trip_representation(spark):
    def count_significant_digits(number: str) -> int:
        return len(number.lower().split("e")[0].replace(".", "").strip("-0"))

    rng = random.Random(5)
    amounts = [struct.unpack(">d", rng.randbytes(8))[0] for _ in range(5000)]
    amounts += [
        float(f"{rng.randrange(10 ** rng.randrange(1, 18))}e{rng.randrange(-30, 30)}")
        for _ in range(20_000)
    ]
    amounts = [
        amount
        for amount in amounts + [2.0**power for power in range(-1000, 1000)]
        if math.isfinite(amount)
    ]
    for amount, payload in zip(
        amounts, encode_sales(spark, [("", amount) for amount in amounts]), strict=True
    ):
        encoded_amount = json.loads(payload, parse_float=str)["amount"]
        assert float(encoded_amount) == amount
        assert count_significant_digits(encoded_amount) == count_significant_digits(
            repr(amount)
        ), encoded_amount


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.none() | st.text(),
            st.none() | st.floats(allow_nan=False, allow_infinity=False),
        )
    )
)
def test_sale_encoding_round_trips(spark, sales):
    assert decode_values(spark, SALE, encode_sales(spark, sales)) == sales


@pytest.mark.parametrize("value_format", [SALE, READING])
def test_filters_do_not_reparse_json(spark, value_format, capsys):
    decoded_df = value_format.decode(
        create_records(spark, [("key", "{}")]).repartition(2)
    )
    decoded_df.filter(col("record_value")[value_format.fields[1].name] > 1).explain()
    assert capsys.readouterr().out.count("parseJson") == 1
