"""Queries that return estimates from sketches and trained models.

These have no SQL equivalent. The statement next to each query computes the ground truth used to evaluate it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartwake.models import bots, demand, propensity, recommendations, segments
from cartwake.operators import sketches
from cartwake.operators.orders import latest_orders
from cartwake.plans.summaries import store_visitor_sketches
from cartwake.queries import inputs
from cartwake.queries.audience import VISIT_SESSIONS_SQL
from cartwake.queries.shared_sql import LINES, SILVER
from cartwake.sources.datasets import read_input
from cartwake.sources.lake import Lake

# Default train/test cutoff: models are trained on events before this date and evaluated on the rest.
HOLDOUT_START = date(2024, 3, 11)
_CUTOFF = f"DATE '{HOLDOUT_START}'"


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly distinct devices per store from stored, mergeable daily sketches."""
    daily_sketches = store_visitor_sketches(
        read_input(spark, data_dir, "bronze_events"), Lake.scratch(spark)
    )
    return sketches.unique_visitors(daily_sketches)


EXACT_VISITORS = f"""
WITH {SILVER}
SELECT store_id, period, date_trunc(period, event_time)::DATE AS period_start, count(*) AS events,
       count(DISTINCT device_id) AS devices
FROM silver, unnest(['day', 'week']) periods(period) WHERE device_id IS NOT NULL GROUP BY ALL"""


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per currency."""
    return sketches.order_value_quantiles(inputs.lines(spark, data_dir))


EXACT_ORDER_VALUES = f"""
WITH {LINES}, totals AS (SELECT currency, sum(revenue) AS total FROM lines GROUP BY order_key, currency)
SELECT currency, list(total) AS order_values FROM totals WHERE total IS NOT NULL GROUP BY currency"""


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IP addresses (at least 0.5% of all traffic) and their countries."""
    heavy_hitters = sketches.heavy_hitter_addresses(inputs.events(spark, data_dir))
    return (
        inputs.places(spark, data_dir)
        .locate(heavy_hitters)
        .select("ip", "country", "events", "total_events")
    )


EXACT_ADDRESS_EVENTS = f"WITH {SILVER} SELECT ip, count(*) AS events FROM silver WHERE ip IS NOT NULL GROUP BY ip"


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict the purchase probability of each session on or after `cutoff`, training on earlier sessions."""
    return propensity.purchase_propensity(inputs.events(spark, data_dir), cutoff)


EXACT_VISIT_OUTCOMES = f"""
SELECT device_id, session_start, has_order FROM ({VISIT_SESSIONS_SQL}) WHERE session_start >= {_CUTOFF}"""


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Recommend ten unseen products per device, training on browsing history before `cutoff`."""
    return recommendations.recommend_products(inputs.events(spark, data_dir), cutoff)


EXACT_PRODUCTS_SEEN = f"""
WITH {SILVER}
SELECT device_id, event_time >= {_CUTOFF} AS is_held_out, list(product_id) AS products
FROM silver WHERE device_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL"""


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Forecast units per product for the two weeks from `cutoff`, alongside recent and actual units sold."""
    return demand.backtest_forecast(inputs.events(spark, data_dir), cutoff)


EXACT_DEMAND = f"""
WITH {LINES}
SELECT product_id, coalesce(sum(amount) FILTER (order_day - {_CUTOFF} BETWEEN -14 AND -1), 0)::BIGINT AS recent_units,
       coalesce(sum(amount) FILTER (order_day - {_CUTOFF} BETWEEN 0 AND 13), 0)::BIGINT AS actual_units
FROM lines WHERE product_id <> 0 GROUP BY product_id HAVING min(order_day) < {_CUTOFF}"""


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers with orders into five segments by recency, frequency and purchase volume."""
    return segments.segment_customers(latest_orders(inputs.events(spark, data_dir)))


EXACT_CUSTOMER_FIGURES = f"""
WITH {LINES}
SELECT customer, ((SELECT max(order_day) FROM lines) - max(order_day))::INTEGER AS recency_days,
       count(DISTINCT order_key) AS orders, coalesce(sum(amount) FILTER (amount > 0), 0)::BIGINT AS units
FROM lines WHERE customer IS NOT NULL GROUP BY customer"""


def disguised_bot_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each device by behavioural similarity to declared bots and flag likely undeclared bots."""
    return bots.detect_disguised_bots(inputs.events(spark, data_dir))
