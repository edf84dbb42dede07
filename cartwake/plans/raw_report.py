"""Compute revenue by country directly from raw messages, without intermediate tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.operators.events import has_valid_timestamp, prepare_events
from cartwake.operators.geo import RangeIndex
from cartwake.operators.messages import parse_events, quarantine_records
from cartwake.operators.orders import (
    ORDER_FIELDS,
    cart_lines,
    latest_orders,
    revenue_by,
)
from cartwake.schemas import MESSAGE_KEY
from cartwake.session import materialize, run_concurrently
from cartwake.sources.lake import Lake


def report_revenue_by_country(
    messages: DataFrame, ranges: DataFrame, lake: Lake
) -> DataFrame:
    """Write and return the report. Messages that are malformed or lack a valid timestamp are quarantined with their payload.

    Messages are parsed once, and only the small subset needed for the two outputs is materialized.
    """
    relevant = (
        parse_events(messages, ("time_stamp", "ip", *ORDER_FIELDS))
        .where(~has_valid_timestamp() | F.isnotnull("order_id"))
        .withColumn("payload", F.when(~has_valid_timestamp(), F.col("payload")))
    )
    parsed, range_index = run_concurrently(
        lake.spark, lambda: materialize(relevant), lambda: RangeIndex.of_ranges(ranges)
    )
    orders = range_index.locate(latest_orders(prepare_events(parsed), MESSAGE_KEY))
    report = lake["revenue_by_country"]
    run_concurrently(
        lake.spark,
        lambda: lake["quarantined_messages"].replace(
            quarantine_records(parsed.where(~has_valid_timestamp()))
        ),
        lambda: report.replace(revenue_by(cart_lines(orders), "country")),
    )
    return report.read()
