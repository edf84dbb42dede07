"""Incremental updates to daily revenue as orders are restated.

The ledger has one row per order: the recency of its latest event, the amounts that event `booked` per
currency, and the amounts `retracted` from the order's previous state. Daily totals are updated by summing
these entries, so the cost scales with the number of changed orders rather than the size of the affected days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions.money import MONEY_TYPE, sum_money
from cartwake.operators.joins import lookup_join
from cartwake.operators.orders import cart_lines, latest_orders, order_totals
from cartwake.schemas import DAILY_KEY, ORDER_KEY


def ledger_entries(events: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    """Build one ledger entry per order in `events`, with no retractions."""
    totals = order_totals(
        cart_lines(latest_orders(events, tiebreakers)),
        "time_stamp",
        *tiebreakers,
        "order_day",
    )
    return (
        totals.groupBy(
            *ORDER_KEY, F.struct("time_stamp", *tiebreakers).alias("recency")
        )
        .agg(F.collect_list(F.struct(*DAILY_KEY, "revenue")).alias("booked"))
        .withColumn("retracted", F.slice("booked", 1, 0))
    )


def superseding_entries(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the `entries` that are new or more recent than the ledger's, retracting any previously booked amounts."""
    existing = ledger.selectExpr(
        *ORDER_KEY, "recency AS known_recency", "booked AS known_booked"
    )
    return (
        lookup_join(entries, existing, ORDER_KEY)
        .where("known_recency IS NULL OR recency > known_recency")
        .selectExpr(
            *ORDER_KEY,
            "recency",
            "booked",
            "coalesce(known_booked, retracted) AS retracted",
        )
    )


def daily_deltas(entries: DataFrame) -> DataFrame:
    """Compute the net change in order count and revenue per day and currency from `entries`."""
    return (
        entries.selectExpr("stack(2, 1L, booked, -1L, retracted) AS (sign, amounts)")
        .selectExpr("sign", "inline(amounts)")
        .groupBy(*DAILY_KEY)
        .agg(
            F.sum("sign").alias("orders"),
            sum_money(F.expr("if(sign > 0, revenue, -revenue)")).alias("revenue"),
        )
        .where("orders <> 0 OR revenue <> 0")
    )


def apply_daily_deltas(daily: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add `deltas` to the `daily` totals and return only the affected rows. A row may end up with zero orders."""
    before = daily.selectExpr(
        *DAILY_KEY, "orders AS orders_before", "revenue AS revenue_before"
    )
    return lookup_join(deltas, before, DAILY_KEY).selectExpr(
        *DAILY_KEY,
        "orders + coalesce(orders_before, 0) AS orders",
        f"CAST(revenue + coalesce(revenue_before, 0) AS {MONEY_TYPE}) AS revenue",
    )


def compare_daily_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of the daily table side by side, labeling each row with its `change` type."""

    def suffix_metrics(daily: DataFrame, suffix: str) -> DataFrame:
        metrics = (
            F.col(metric).alias(f"{metric}_{suffix}")
            for metric in ("orders", "revenue")
        )
        return daily.select(F.struct(*DAILY_KEY).alias("key"), *metrics)

    change_type = (
        F.when(F.isnull("orders_before"), "inserted")
        .when(F.isnull("orders_after"), "deleted")
        .when(
            F.expr("orders_before <> orders_after OR revenue_before <> revenue_after"),
            "updated",
        )
        .otherwise("unchanged")
    )
    joined = suffix_metrics(before, "before").join(
        suffix_metrics(after, "after"), "key", "full"
    )
    return joined.select("key.*", *joined.columns[1:], change_type.alias("change"))
