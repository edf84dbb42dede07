"""Tests for converting revenue to a reporting currency at supplied or price-implied exchange rates."""

import re
from datetime import date
from decimal import Decimal

import pytest

from cartwake.functions.time import DAY
from cartwake.operators.currency import (
    CURRENCY_CODES,
    implied_rates,
    revenue_in_reporting_currency,
)
from cartwake.operators.orders import order_lines
from cartwake.queries import gold
from tests.building import NEW_YEAR_EPOCH, make_df, item, order, timed
from tests.comparing import to_multiset, run_sql


def test_implied_rates_are_robust_to_mispriced_items(spark):
    carts = [
        {
            "currency": currency,
            "cart_products": [item(product_id, f"{100 * product_id / rate:.2f}")],
        }
        for product_id in range(1, 8)
        for currency, rate in (("€", 1), ("USD", 0.8), (" £", 1.25))
    ]
    carts += [
        {
            "cart_products": [
                item(1, "1", currency="USD"),
                item(2, "-5", currency="USD"),
                item(99, currency="kr"),
            ]
        }
    ]
    rates = {
        row.currency: (float(row.rate), row.pieces)
        for row in implied_rates(timed(spark, carts), "EUR").collect()
    }
    assert rates == {"EUR": (1, 7), "USD": (0.8, 7), "GBP": (1.25, 7)}


def test_ambiguous_currency_symbols_get_per_store_rates(spark):
    offers = [
        ("home", "€", 1, "9"),
        ("north", "$", 1, "10"),
        ("south", "$", 1, "180"),
        ("new", "$", 2, "7"),
    ]
    orders = [
        order(1, item(id_, price), store_id=store, currency=symbol)
        for store, symbol, id_, price in offers
    ]
    events_df = timed(spark, orders)
    rates_df = implied_rates(events_df, "EUR")
    expected = [
        ("EUR", None, 1),
        ("$", "north", Decimal("0.9")),
        ("$", "south", Decimal("0.05")),
    ]
    assert to_multiset(rates_df.drop("pieces")) == to_multiset(expected)
    converted_df = revenue_in_reporting_currency(
        order_lines(events_df).selectExpr("*", "'Aland' AS country"), rates_df, "EUR"
    )
    assert to_multiset(
        converted_df.select("orders", "revenue", "unconverted_lines")
    ) == to_multiset([(4, 27, 1)])


def test_daily_rates_join_on_order_day_and_unconverted_lines_are_counted(spark):
    basket = (
        item(currency="USD"),
        item(currency="€"),
        item(currency="kr"),
        item(price=None, currency="kr"),
    )
    lines_df = order_lines(
        timed(
            spark,
            [order(1, *basket), order(2, *basket, time_stamp=NEW_YEAR_EPOCH + DAY)],
        )
    )
    rates_df = make_df(
        spark,
        [("USD", date(2024, 1, 1), 0.5)],
        "currency string, order_day date, rate double",
    )
    converted_df = revenue_in_reporting_currency(
        lines_df.selectExpr("*", "'Aland' AS country"), rates_df, "EUR"
    )
    assert to_multiset(converted_df.drop("country", "currency")) == to_multiset(
        [(date(2024, 1, 1), 1, Decimal(15), 1), (date(2024, 1, 2), 1, Decimal(10), 2)]
    )


def test_converted_revenue_matches_line_by_line_reference(spark, data_dir):
    rate_rows = gold.implied_exchange_rates(spark, data_dir).collect()
    rates = {(row.currency, row.store_id): row.rate for row in rate_rows} | {
        ("EUR", None): 1
    }
    lines = run_sql(gold.EXACT_UNCONVERTED_REVENUE, data_dir).to_pylist()
    expected = {}
    for day, country, store, currency, revenue in (line.values() for line in lines):
        trimmed_currency = (currency or "").strip()
        code = CURRENCY_CODES.get(trimmed_currency, trimmed_currency)
        converted_revenue = (revenue or 0) * rates.get(
            (code, None if re.fullmatch("[A-Z]{3}", code) else store), 0
        )
        expected[day, country] = (
            expected.get((day, country), Decimal(0)) + converted_revenue
        )
    rows = gold.revenue_single_currency(spark, data_dir).collect()
    assert {(row.order_day, row.country): row.revenue for row in rows} == pytest.approx(
        expected, abs=Decimal("0.01")
    )
