"""Approximate aggregations that use fixed-size, mergeable sketches to avoid a full sort or shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions.money import MONEY_TYPE
from cartwake.operators.events import count_events, deduplicate_events
from cartwake.operators.joins import lookup_join
from cartwake.operators.orders import order_totals

# 2^14 registers give a standard error below 1% in 8 kB.
_REGISTER_BITS = 14
_RANK_ACCURACY = 10_000
_MAX_TRACKED_ADDRESSES = 10_000


def daily_visitor_sketches(events: DataFrame) -> DataFrame:
    """Count events with a device ID and build a HyperLogLog `sketch` of those IDs per store and day."""
    device_events = events.where("device_id IS NOT NULL")
    group_keys = ("store_id", "event_day")
    sketches = device_events.groupBy(*group_keys).agg(
        F.hll_sketch_agg(F.xxhash64("device_id"), _REGISTER_BITS).alias("sketch")
    )
    return lookup_join(count_events(device_events, *group_keys), sketches, group_keys)


def unique_visitors(
    sketches: DataFrame, periods: Sequence[str] = ("day", "week")
) -> DataFrame:
    """Roll up daily sketches to event and estimated device counts per store and `day`, `week`, `month`, `quarter` or `year`."""
    period_starts = (
        F.struct(
            F.lit(period).alias("period"),
            (
                F.col("event_day") if period == "day" else F.trunc("event_day", period)
            ).alias("period_start"),
        )
        for period in periods
    )
    return (
        sketches.select("*", F.inline(F.array(*period_starts)))
        .groupBy("store_id", "period", "period_start")
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices"),
        )
    )


def order_value_quantiles(
    order_lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per currency, with a relative rank error of at most 1/10,000."""
    estimates = F.percentile_approx(
        "revenue", [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    # The sketch stores doubles, so rounding could push a very large value just outside the actual min/max range.
    clamped_estimate = F.least(F.greatest("estimate", "least"), "greatest").cast(
        MONEY_TYPE
    )
    return (
        order_totals(order_lines)
        .where("revenue IS NOT NULL")
        .groupBy("currency")
        .agg(
            F.count("*").alias("orders"),
            F.min("revenue").alias("least"),
            F.max("revenue").alias("greatest"),
            estimates.alias("estimates"),
        )
        .select("*", F.explode(by_percentile).alias("percentile", "estimate"))
        .select(
            "currency", "percentile", "orders", clamped_estimate.alias("order_value")
        )
    )


def heavy_hitter_addresses(events: DataFrame, min_share: float = 1 / 200) -> DataFrame:
    """Return all IP addresses with at least `min_share` of the events that have an IP, and none below half that share.

    The frequent-items sketch has a count error below 1/2,500 of all events. Setting the threshold at
    75% of `min_share` allows for that error in both directions.
    """
    if min_share < 16 / _MAX_TRACKED_ADDRESSES:
        raise ValueError(f"a share of {min_share} is too small for the sketch to tell")
    top_ips = F.expr(
        f"approx_top_k(ip, {int(2 / min_share) + 1}, {_MAX_TRACKED_ADDRESSES})"
    )
    return (
        deduplicate_events(events.where("ip IS NOT NULL"), "ip")
        .agg(top_ips.alias("commonest"), F.count("*").alias("total_events"))
        .select(F.inline("commonest").alias("ip", "events"), "total_events")
        .where(F.col("events") >= F.col("total_events") * (0.75 * min_share))
    )
