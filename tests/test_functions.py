"""Tests for column expressions, checked against hand-written cases and the Python standard library."""

import json
from decimal import Decimal
from ipaddress import ip_address

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwake.functions.addresses import ip_to_hex, ip_to_long, decimal_to_hex
from cartwake.functions.money import parse_price
from cartwake.functions.text import normalize_search_term, to_integer, url_host
from cartwake.functions.time import parse_local_timestamp
from cartwake.operators.events import clean_events
from cartwake.operators.messages import (
    parse_and_clean_messages,
    parse_events,
    sparse_records,
)
from cartwake.schemas import EVENT_FIELDS
from cartwake.sources.datasets import read_input
from tests.awkward import IP_ADDRESSES
from tests.building import topic
from tests.comparing import evaluate_expression

# Each Hypothesis example runs a Spark job, so use a few examples with many values each.
_SIZE_CHECKS = (
    HealthCheck.large_base_example,
    HealthCheck.data_too_large,
    HealthCheck.too_slow,
)
bulk_settings = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=_SIZE_CHECKS,
)

_IP_FRAGMENTS = (
    ":",
    ":",
    "::",
    ".",
    "0",
    "1",
    "01",
    "255",
    "256",
    "fFfF",
    "12345",
    "1.2.3.4",
    "1:2:3",
    "%",
    "/8",
    "g",
)
_valid_ip_strings = st.ip_addresses().flatmap(
    lambda ip: st.sampled_from([str(ip), ip.exploded.upper(), f"\xa0{ip}%e0 "])
)
_ip_like_strings = st.lists(st.sampled_from(_IP_FRAGMENTS), max_size=8).map("".join)


def assert_cases(spark, expression, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases), strict=True))
        == cases
    )


def reference_ip_to_int(text: str | None) -> int | None:
    try:
        return int(ip_address((text or "").strip()))
    except ValueError:
        return None


@bulk_settings
@given(
    st.lists(
        _valid_ip_strings | _ip_like_strings, min_size=150, max_size=150, unique=True
    )
)
def test_ip_conversion_matches_ipaddress_module(spark, ip_strings):
    ip_strings = [
        *ip_strings,
        *IP_ADDRESSES,
        "1.2.3.4\n",
        "1:2:3:4:5:6:7::",
        "1:2:3:4:5:6:7:8::",
        "1:2:3:4:5:6:1.2.3.4",
        "١.2.3.4",
    ]
    expected = {text: reference_ip_to_int(text) for text in ip_strings}
    assert_cases(
        spark,
        ip_to_hex("text"),
        {t: None if n is None else f"{n:032x}" for t, n in expected.items()},
    )
    assert_cases(
        spark,
        ip_to_long("text"),
        {t: None if n is None or n >= 2**63 else n for t, n in expected.items()},
    )


@bulk_settings
@given(
    st.lists(
        st.integers(0, 130).flatmap(lambda bits: st.integers(2**bits // 2, 2**bits)),
        min_size=50,
        unique=True,
    )
)
def test_decimal_to_hex_is_exact_within_128_bits(spark, numbers):
    cases = {
        str(number): f"{number:032x}" if number < 2**128 else None
        for number in [*numbers, 2**128 - 1, 2**128]
    }
    cases |= {
        "0" * 60 + "17": f"{17:032x}",
        **dict.fromkeys(("", "-1", "+1", "1.0", " 1", "1e3", "1\n", None)),
    }
    assert_cases(spark, decimal_to_hex("text"), cases)


def test_parse_price_handles_locale_formats(spark):
    cases = {
        **dict.fromkeys(
            ("1,234.56", "1.234,56", "1'234.56", "€ 1\xa0234,56", "1234.56 kr."),
            Decimal("1234.56"),
        ),
        **dict.fromkeys((None, "", "free", "-.,", "٣", "1" + "0" * 16)),
        "1.250": Decimal(1250),
        "12.5": Decimal("12.50"),
        "Fr. 5.-": Decimal("0.50"),
        "5.-": Decimal(5),
        "EUR -3,00": Decimal(-3),
        "9" * 16 + ",99": Decimal("9" * 16 + ".99"),
        "0" * 60 + "7": Decimal(7),
    }
    assert_cases(spark, parse_price(F.col("text")), cases)


def test_to_integer_accepts_only_plain_64_bit_integers(spark):
    invalid_cases = dict.fromkeys(
        (None, "", "7.0", "1e3", "7L", "- 7", "٣", "7\0", str(2**63))
    )
    assert_cases(
        spark,
        to_integer("text"),
        {"0": 0, "007": 7, "\t+7　": 7, str(-(2**63)): -(2**63), **invalid_cases},
    )


def test_search_terms_normalize_case_and_whitespace_but_keep_accents(spark):
    assert_cases(
        spark,
        normalize_search_term("text"),
        {" Rosé\xa0\t GOLD\n": "rosé gold", "ÖHR": "öhr", " ": None},
    )


def test_url_host_accepts_only_http_and_https_urls(spark):
    hosts = {"HTTPS://Shop.Example:8443/a": "shop.example", "http://a?b/c": "a"}
    assert_cases(
        spark,
        url_host("text"),
        hosts | dict.fromkeys(("http:///a", "ftp://a", " http://a", None)),
    )


def test_parse_local_timestamp_rejects_invalid_times_and_formats(spark):
    invalid_inputs = (
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00\n",
        "",
        None,
    )
    # The second value falls in a DST gap in the test time zone, but must still parse for visitors in other zones.
    valid_cases = {
        text: text for text in ("2024-02-29 23:59:59", "2024-09-29 02:30:00")
    }
    assert_cases(
        spark,
        parse_local_timestamp(F.col("text")).cast("string"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_status_distinguishes_ok_partial_and_malformed_messages(spark):
    # The corrupted payloads are synthetic.
    payloads_by_status = {
        "ok": ["{}", '{"product_id": 42, "Ip": 1}', "{'ip': 'a'}"],
        "partial": [
            '{"utm_source": "mail"}',
            '{"time_stamp": 1704067200000}',
            '{"cart_products": [{"amount": "1"}]}',
        ],
        "malformed": [None, "", " ", "null", "[{}]", '{"ip": "10.0', b"\xff\xfe"],
    }
    cases = [
        (status, payload)
        for status, payloads in payloads_by_status.items()
        for payload in payloads
    ]
    parsed_df = parse_events(topic(spark, [payload for _, payload in cases])).orderBy(
        "msg_offset"
    )
    assert [row.parse_status for row in parsed_df.collect()] == [
        status for status, _ in cases
    ]


@pytest.mark.parametrize(
    "fields", [EVENT_FIELDS, ("cart_products", "option")], ids=["all", "some"]
)
def test_malformed_payloads_yield_all_null_fields(spark, fields):
    # Corrupt a synthetic payload at each position, once by truncating there and once by deleting that character.
    valid_payload = '{"ip":"a","cart_products":[{"amount":1,"option":[{"value_id":3},{}]}],"option":{"alloy":"r"},"order_id":2}'
    payloads = [
        valid_payload[:index] + suffix
        for index in range(len(valid_payload))
        for suffix in ("", valid_payload[index + 1 :])
    ]

    def starts_with_json_object(text: str) -> bool:
        try:
            return isinstance(json.JSONDecoder().raw_decode(text)[0], dict)
        except ValueError:
            return False

    for row in parse_events(topic(spark, payloads), fields).collect():
        assert (row.parse_status != "malformed") == starts_with_json_object(
            payloads[row.msg_offset]
        )
        assert row.parse_status != "malformed" or [row[name] for name in fields] == [
            None
        ] * len(fields)


def test_cleaning_removes_empty_values_recursively(spark):
    cases = [
        ({"order_id": 0, "is_paypal": False}, {"is_paypal": False, "order_id": 0}),
        ({"ip": "", "price": " "}, {"price": " "}),
        (
            {"option": [None, {}, {"alloy": ""}, {"category id": "9"}]},
            {"option": [{"category id": "9"}]},
        ),
        ({"cart_products": [None, {"price": "", "option": [{}]}]}, {}),
        (
            {"cart_products": [{"amount": 0, "option": []}] * 2},
            {"cart_products": [{"amount": 0}] * 2},
        ),
        ({"key_search": 'é💍"\\/\n\x01'}, {"key_search": 'é💍"\\/\n\x01'}),
    ]
    records_df = sparse_records(
        parse_and_clean_messages(topic(spark, [payload for payload, _ in cases]))
    ).orderBy("msg_offset")
    assert [(row.record_json, row.field_count) for row in records_df.collect()] == [
        (json.dumps(expected, ensure_ascii=False, separators=(",", ":")), len(expected))
        for _, expected in cases
    ]


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = clean_events(read_input(spark, awkward_dir, "bronze_events")).drop(
        "cart_items"
    )
    assert clean_events(cleaned_df).drop("cart_items").collect() == cleaned_df.collect()
