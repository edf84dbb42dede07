"""Sessionization: split each device's events wherever the inactivity gap exceeds `SESSION_GAP` seconds.

Sorting events per device would cause skew, sending all of a bot's traffic to one task. A device's events in
the same 30-minute time bucket always share a session, so they are pre-aggregated into one *partial session*
per device and bucket. Only these are sorted, and a device has at most 48 per day regardless of event volume.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions.money import sum_money, sum_units
from cartwake.functions.time import MINUTE, period_index
from cartwake.operators.agents import with_agent_attributes
from cartwake.operators.events import count_events, has_cart, is_order
from cartwake.operators.joins import lookup_join
from cartwake.operators.orders import cart_lines
from cartwake.session import stored

SESSION_GAP = 30 * MINUTE


class SessionMetric(NamedTuple):
    """A session-level metric. `combine` must be able to re-aggregate its own partial results: sum, min or max."""

    combine: Callable[[Column | str], Column]
    value: Column | str


def with_time_bucket(events: DataFrame) -> DataFrame:
    """Drop events without a device ID and add the 30-minute bucket index as `_cell`."""
    return events.where("device_id IS NOT NULL").withColumn(
        "_cell", period_index("time_stamp", SESSION_GAP)
    )


def _partial_sessions(
    events: DataFrame, metrics: Mapping[str, SessionMetric]
) -> DataFrame:
    # Spark uses sort-based aggregation for structs, which is fastest when the first grouping key is numeric.
    return (
        with_time_bucket(events)
        .groupBy("_cell", "device_id")
        .agg(
            F.min("time_stamp").alias("first_second"),
            F.max("time_stamp").alias("last_second"),
            *(combine(value).alias(name) for name, (combine, value) in metrics.items()),
        )
    )


def assign_sessions(partials: DataFrame) -> DataFrame:
    """Add `visit`, the start time of the session containing each partial session. Partial sessions may overlap."""
    device_window = Window.partitionBy("device_id").orderBy("first_second")
    previous_end = F.max("last_second").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = F.when(
        previous_end.isNull() | (F.col("first_second") - previous_end > SESSION_GAP),
        F.col("first_second"),
    )
    return partials.withColumn("visit", session_start).withColumn(
        "visit", F.max("visit").over(device_window)
    )


def merge_partial_sessions(
    partials: DataFrame, metrics: Mapping[str, SessionMetric]
) -> DataFrame:
    """Aggregate the output of `assign_sessions` to one row per session. The result can be reused as partial sessions."""
    return partials.groupBy("device_id", F.col("visit").alias("first_second")).agg(
        F.max("last_second").alias("last_second"),
        *(metric.combine(name).alias(name) for name, metric in metrics.items()),
    )


def visits(events: DataFrame, /, **metrics: SessionMetric) -> DataFrame:
    """Return one row per session with `device_id`, `first_second`, `last_second` and the given metrics."""
    return merge_partial_sessions(
        assign_sessions(_partial_sessions(events, metrics)), metrics
    )


def session_bounds() -> tuple[Column, Column]:
    """Return the `session_start` and `session_end` timestamp columns."""
    return (
        F.timestamp_seconds("first_second").alias("session_start"),
        F.timestamp_seconds("last_second").alias("session_end"),
    )


def visit_sessions(events: DataFrame) -> DataFrame:
    """Return each session with its landing page, distinct product count and order flag."""
    # Duplicate events affect neither metric, so only one URL per partial session is shuffled.
    metrics = {
        "opening": SessionMetric(
            F.min, F.struct("time_stamp", "event_id", "current_url")
        ),
        "has_order": SessionMetric(F.max, is_order()),
    }
    partials = stored(assign_sessions(_partial_sessions(events, metrics)))
    bucket_keys = ["device_id", "_cell"]
    # Distinct counts are not additive across partial sessions, so join each bucket's products to their session.
    counts = (
        lookup_join(
            count_events(with_time_bucket(events), *bucket_keys, "product_id"),
            partials.select(*bucket_keys, "visit"),
            bucket_keys,
        )
        .groupBy("device_id", F.col("visit").alias("first_second"))
        .agg(
            F.sum("events").alias("events"),
            F.count_distinct("product_id").alias("products"),
        )
    )
    return (
        merge_partial_sessions(partials, metrics)
        .join(counts, ["device_id", "first_second"])
        .select(
            "device_id",
            *session_bounds(),
            F.col("opening.event_id").alias("first_event_id"),
            "events",
            F.col("opening.current_url").alias("landing_url"),
            "products",
            "has_order",
        )
    )


def conversion_by_platform(events: DataFrame) -> DataFrame:
    """Count sessions, bounces and conversions by the device class, OS and browser of each session's first event."""
    # A session has a single event if its min and max event IDs are equal. Duplicates do not affect this check.
    sessions = visits(
        events,
        opening=SessionMetric(F.min, F.struct("time_stamp", "event_id", "user_agent")),
        least_id=SessionMetric(F.min, "event_id"),
        greatest_id=SessionMetric(F.max, "event_id"),
        has_order=SessionMetric(F.max, is_order()),
    )
    return (
        with_agent_attributes(
            sessions.withColumn("user_agent", F.col("opening.user_agent"))
        )
        .groupBy("device_class", "os_family", "browser_family")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.expr("least_id = greatest_id")).alias("bounces"),
            F.count_if("has_order").alias("ordering_sessions"),
        )
        .withColumn("conversion_rate", F.expr("ordering_sessions / sessions"))
    )


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Return the last cart of each session without an order, with its value per currency."""
    cart = F.when(
        has_cart(), F.struct("time_stamp", "event_id", "currency", "cart_products")
    )
    abandoned = (
        visits(
            events,
            has_order=SessionMetric(F.max, is_order()),
            cart=SessionMetric(F.max, cart),
        )
        .where("NOT has_order")
        .select(
            "device_id",
            "first_second",
            "cart.event_id",
            "cart.currency",
            "cart.cart_products",
        )
    )
    session_start, _ = session_bounds()
    return (
        cart_lines(abandoned)
        .groupBy("device_id", session_start, "currency", "event_id")
        .agg(
            F.count("*").alias("cart_items"),
            sum_units("amount").alias("units"),
            sum_money("revenue").alias("cart_value"),
        )
    )
