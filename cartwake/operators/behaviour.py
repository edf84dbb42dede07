"""Visitor behaviour analytics: views, searches, clicks and their conversion to orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions.money import sum_money
from cartwake.functions.text import normalize_search_term, to_integer, url_host
from cartwake.functions.time import DAY, HOUR, MINUTE, WEEK, period_index
from cartwake.operators.agents import with_agent_attributes
from cartwake.operators.events import (
    count_events_and_devices,
    has_cart,
    is_order,
    is_view,
    deduplicate_events,
)
from cartwake.operators.joins import asof_join, lookup_join
from cartwake.operators.orders import order_lines, revenue_by

# Page options that describe a jewellery product rather than a listing.
PRODUCT_ATTRIBUTES = (
    "alloy",
    "diamond",
    "finish",
    "pearlcolor",
    "shapediamond",
    "stone",
)


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Count the devices per store that reached each funnel step: view, cart and order.

    A device completes the funnel if it has a cart event between its first view and its last order.
    Aggregating these two bounds per device avoids sorting its events.
    """
    visitor_key = ["device_id", "store_id"]
    sort_key = F.struct("time_stamp", "event_id")
    device_events = events.where("device_id IS NOT NULL")
    bounds = device_events.groupBy(*visitor_key).agg(
        F.min(F.when(is_view(), sort_key)).alias("first_view"),
        F.max(F.when(is_order(), sort_key)).alias("last_order"),
    )
    carts = device_events.select(
        *visitor_key, F.when(has_cart() & ~is_order(), sort_key).alias("cart")
    ).distinct()
    steps = {
        "viewed": "first_view IS NOT NULL",
        "carted": "first_view < cart",
        "ordered": "first_view < cart AND cart < last_order",
    }
    return (
        lookup_join(carts, bounds, visitor_key)
        .groupBy(*visitor_key)
        .agg(
            *(
                F.bool_or(F.expr(condition)).alias(step)
                for step, condition in steps.items()
            )
        )
        .groupBy("store_id")
        .agg(
            F.count("*").alias("devices"),
            *(F.count_if(step).alias(step) for step in steps),
        )
    )


def product_conversion(events: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each viewed product's conversion rate: the share of viewing devices that went on to order it."""
    join_keys = ["product_id", "device_id"]
    views = (
        deduplicate_events(
            events.where(is_view() & F.isnotnull("device_id")), *join_keys, "time_stamp"
        )
        .groupBy(*join_keys)
        .agg(F.count("*").alias("views"), F.min("time_stamp").alias("first_view"))
    )
    purchases = (
        order_lines(events)
        .groupBy(*join_keys)
        .agg(F.max("time_stamp").alias("last_order"))
    )
    counts = (
        views.join(purchases, join_keys, "left")
        .groupBy("product_id")
        .agg(
            F.sum("views").alias("views"),
            F.count("*").alias("viewers"),
            F.count_if(F.expr("last_order >= first_view")).alias("buyers"),
        )
    )
    return lookup_join(
        counts, products.select("product_id", "product_name"), ["product_id"]
    ).selectExpr(
        "product_id",
        "product_name",
        "views",
        "viewers",
        "buyers",
        "buyers / viewers AS conversion_rate",
    )


def option_interest(events: DataFrame) -> DataFrame:
    """Count events and devices for each attribute value selected or used as a filter on a page."""
    choice_exprs = [
        f"struct('{name}' AS attribute, picked.{name} AS choice)"
        for name in PRODUCT_ATTRIBUTES
    ]
    choice_exprs.append(
        "struct(picked.option_label AS attribute, picked.value_label AS choice)"
    )
    choices = (
        events.select(
            "event_id", "device_id", F.explode_outer("option").alias("picked")
        )
        .where("picked IS NOT NULL")
        .selectExpr(
            "event_id", "device_id", f"inline(array({', '.join(choice_exprs)}))"
        )
        .dropna(subset=["attribute", "choice"])
    )
    return count_events_and_devices(choices, "attribute", "choice")


def search_terms(events: DataFrame) -> DataFrame:
    """Count searches and devices per store and term, with the term's share of the store's searches."""
    searches = events.where("key_search IS NOT NULL").withColumn(
        "term", normalize_search_term("key_search")
    )
    counts = count_events_and_devices(
        searches.where("term IS NOT NULL"), "store_id", "term"
    )
    totals = counts.groupBy("store_id").agg(F.sum("events").alias("store_events"))
    return lookup_join(counts, totals, ["store_id"]).selectExpr(
        "store_id",
        "term",
        "events AS searches",
        "devices",
        "events / store_events AS share",
    )


def recommendation_performance(
    events: DataFrame, window_seconds: int = DAY
) -> DataFrame:
    """Compute recommendation clicks and conversions per slot.

    A click converts if the same device orders the product within `window_seconds`.
    """
    click_events = events.where("recommendation_product_id IS NOT NULL").select(
        "event_id",
        "device_id",
        "time_stamp",
        to_integer("recommendation_product_id").alias("product_id"),
        F.col("recommendation_clicked_position").alias("slot"),
    )
    click_key = ("device_id", "product_id", "time_stamp", "slot")
    clicks = (
        deduplicate_events(click_events.where("product_id IS NOT NULL"), *click_key)
        .groupBy(*click_key)
        .count()
    )
    purchases = order_lines(events).select("device_id", "product_id", "time_stamp")
    return (
        asof_join(
            clicks, purchases, ["device_id", "product_id"], window_seconds, forward=True
        )
        .groupBy("slot")
        .agg(
            F.sum("count").alias("clicks"),
            F.count_distinct("device_id").alias("devices"),
            F.sum(F.expr("if(mark IS NULL, 0, count)")).alias("converted_clicks"),
        )
        .withColumn("conversion_rate", F.expr("converted_clicks / clicks"))
    )


def referrer_attribution(events: DataFrame, window_seconds: int = WEEK) -> DataFrame:
    """Aggregate orders and revenue by external referrer host, using last-touch attribution per device."""
    touchpoints = (
        events.withColumn("host", url_host("referrer_url"))
        .where(F.col("host") != url_host("current_url"))
        .select("device_id", "time_stamp", "event_id", "host")
    )
    sales = revenue_by(order_lines(events), "device_id", "time_stamp")
    return (
        asof_join(sales, touchpoints, ["device_id"], window_seconds)
        .groupBy(F.col("mark.host").alias("referrer_host"), "currency")
        .agg(F.sum("orders").alias("orders"), sum_money("revenue").alias("revenue"))
    )


def burst_traffic(events: DataFrame, min_rate: int = 20) -> DataFrame:
    """Return devices that sent at least `min_rate` events in any 60-second window.

    Events are counted per second, and the sliding window is partitioned by device and hour. The last minute
    of each hour is replicated into the next so that bursts spanning the boundary are still detected.
    """
    timestamp = F.col("time_stamp")
    event_hour = period_index(timestamp, HOUR)
    minute_window = (
        Window.partitionBy("device_id", "hour")
        .orderBy(timestamp)
        .rangeBetween(1 - MINUTE, 0)
    )
    return (
        deduplicate_events(
            with_agent_attributes(events.where("device_id IS NOT NULL")),
            "device_id",
            timestamp,
            "is_bot",
        )
        .groupBy("device_id", timestamp)
        .agg(F.count("*").alias("events"), F.max("is_bot").alias("bot"))
        .withColumn(
            "hour",
            F.explode(
                F.sequence(event_hour, period_index(timestamp + (MINUTE - 1), HOUR))
            ),
        )
        .withColumn("rate", F.sum("events").over(minute_window))
        .where(F.col("hour") == event_hour)
        .groupBy("device_id")
        .agg(
            F.sum("events").alias("events"),
            F.max("rate").alias("peak_rate"),
            F.timestamp_seconds(
                F.min_by(timestamp, F.struct(-F.col("rate"), timestamp))
            ).alias("peak_time"),
            F.max("bot").alias("declared_bot"),
        )
        .where(F.col("peak_rate") >= min_rate)
    )
