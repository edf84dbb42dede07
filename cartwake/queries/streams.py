"""Queries that run a streaming job over all available messages in the archived topic and return its output."""

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators.geo import GEO_COLUMNS
from cartwake.queries import inputs
from cartwake.queries.shared_sql import (
    USER_AGENT_COLUMNS,
    MESSAGE_LINES,
    MESSAGES,
    ORDERS_AND_REVENUE,
    PRODUCTS,
    RANGES,
    user_agent_attributes_sql,
    sessionize_sql,
    geolocation_sql,
    mentions_sql,
)
from cartwake.schemas import MESSAGE_KEY
from cartwake.sources.datasets import read_input
from cartwake.sources.lake import Lake
from cartwake.streaming import (
    enrich,
    ingest,
    revenue,
    sessions,
    trending,
    view_to_order,
)


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and clean every message in the topic and write it to the staging table."""
    lake = Lake.scratch(spark)
    ingest.start_ingestion(
        inputs.topic(spark, data_dir), lake, outputs=[ingest.STAGING]
    ).awaitTermination()
    fields = ("parse_status", "collection", "store_id", "device_id", "time_stamp")
    return lake[ingest.STAGING].read().select(*MESSAGE_KEY, *fields, "cart_items")


STREAM_INGEST_EVENTS_SQL = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset, parse_status, collection, store_id, device_id, time_stamp,
       coalesce(len(cart_products), 0)::INTEGER AS cart_items
FROM messages"""


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging, catalog and user-agent tables in one pass, and count their rows per topic partition."""
    lake = Lake.scratch(spark)
    ingest.start_ingestion(inputs.topic(spark, data_dir), lake).awaitTermination()
    return ingest.summarize_ingestion(lake)


STREAM_FANOUT_SQL = f"""
WITH {MESSAGES},
latest AS (SELECT max(msg_partition) AS home FROM ({mentions_sql("messages", "msg_partition")}) GROUP BY product_id)
SELECT msg_partition, count(*) AS staged_rows, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (parse_status = 'malformed') AS malformed_rows, count(user_agent) AS agent_rows,
       (SELECT count(*) FROM latest WHERE home = msg_partition) AS products
FROM messages GROUP BY msg_partition"""


def stream_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an ID and twelve attributes to the user-agent table for every message with a user agent."""
    lake = Lake.scratch(spark)
    ingest.start_ingestion(
        inputs.topic(spark, data_dir), lake, outputs=[ingest.USER_AGENTS]
    ).awaitTermination()
    return lake[ingest.USER_AGENTS].read()


STREAM_USER_AGENTS_SQL = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset, {USER_AGENT_COLUMNS} FROM ({user_agent_attributes_sql("messages")}) WHERE user_agent IS NOT NULL"""


def stream_product_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover products in the topic and upsert them into the catalog as pending a crawl."""
    lake = Lake.scratch(spark)
    ingest.seed_catalog(read_input(spark, data_dir, "product_catalog"), lake)
    ingest.start_ingestion(
        inputs.topic(spark, data_dir), lake, outputs=[ingest.CATALOG]
    ).awaitTermination()
    return lake[ingest.CATALOG].read().drop("last_mention")


STREAM_PRODUCT_DISCOVERY_SQL = f"""
WITH {MESSAGES}, {PRODUCTS},
latest AS (
    SELECT product_id, last(current_url ORDER BY msg_partition, msg_offset) AS url
    FROM ({mentions_sql("messages", "msg_partition, msg_offset")}) GROUP BY product_id)
SELECT product_id, if(is_crawl OR url IS NULL, current_url, url) AS current_url, coalesce(is_crawl, false) AS is_crawl,
       product_name, catalog_rows IS NULL AS is_new
FROM products FULL JOIN latest USING (product_id)"""


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tracker messages by payload, regardless of how far apart the duplicates arrive."""
    lake = Lake.scratch(spark)
    messages = inputs.topic(spark, data_dir)
    ingest.start_ingestion(
        messages, lake, outputs=[ingest.STAGING], deduplicate=True
    ).awaitTermination()
    return (
        lake[ingest.STAGING]
        .read()
        .select("payload_sha256", *MESSAGE_KEY, "collection", "device_id", "time_stamp")
    )


def stream_enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming events with product name, user-agent attributes and location for the live Silver table."""
    lake = Lake.scratch(spark)
    messages = inputs.topic(spark, data_dir)
    enrich.start_enrichment(
        messages, lake, lookups=data_dir, fields=enrich.ENRICHED_FIELDS
    ).awaitTermination()
    enrichment_cols = ("product_name", "browser_family", "device_class", *GEO_COLUMNS)
    return (
        lake["live_silver_events"]
        .read()
        .select(*MESSAGE_KEY, "event_time", "product_id", *enrichment_cols)
    )


STREAM_ENRICHED_EVENTS_SQL = f"""
WITH {MESSAGES}, {PRODUCTS}, {RANGES}, placed AS ({geolocation_sql("timed")})
SELECT msg_partition, msg_offset, event_time, product_id, product_name, browser_family, device_class,
       country, region, city
FROM ({user_agent_attributes_sql("placed")}) LEFT JOIN products USING (product_id)"""


def stream_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily revenue from the topic, retracting orders that are later restated."""
    lake = Lake.scratch(spark)
    revenue.start_daily_revenue(inputs.topic(spark, data_dir), lake).awaitTermination()
    return lake["live_revenue_daily"].read()


STREAM_REVENUE_DAILY_SQL = f"""
WITH {MESSAGE_LINES} SELECT order_day, currency, {ORDERS_AND_REVENUE} FROM lines GROUP BY ALL"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the topic's events by device, extending and merging sessions as late events arrive."""
    lake = Lake.scratch(spark)
    sessions.start_sessions(inputs.topic(spark, data_dir), lake).awaitTermination()
    return sessions.read_sessions(lake)


STREAM_SESSIONS_SQL = f"""
WITH {MESSAGES}
SELECT device_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS messages,
       bool_or(is_order) AS has_order
FROM ({sessionize_sql("timed")}) GROUP BY device_id, visit"""


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ten most viewed products for each one-hour sliding window."""
    lake = Lake.scratch(spark)
    trending.start_trending(inputs.topic(spark, data_dir), lake).awaitTermination()
    return trending.read_trending(lake)


STREAM_TRENDING_PRODUCTS_SQL = f"""
WITH {MESSAGES},
counts AS (
    SELECT make_timestamp((time_stamp // 900 - back) * 900000000) AS window_start, product_id, count(*) AS views
    FROM timed, range(4) quarters(back) WHERE product_id IS NOT NULL AND cart_products IS NULL GROUP BY ALL)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY views DESC, product_id))::INTEGER AS view_rank,
       product_id, views
FROM counts QUALIFY view_rank <= 10"""


def stream_view_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order message to the same device's views of the ordered products in the preceding hour."""
    lake = Lake.scratch(spark)
    view_to_order.start_view_matching(
        inputs.topic(spark, data_dir), lake
    ).awaitTermination()
    return lake["views_before_orders"].read()


STREAM_VIEW_TO_ORDER_SQL = f"""
WITH {MESSAGES}
SELECT o.msg_partition AS order_partition, o.msg_offset AS order_offset, v.msg_partition AS view_partition,
       v.msg_offset AS view_offset, device_id, v.product_id, (o.time_stamp - v.time_stamp)::BIGINT AS seconds_before
FROM timed o JOIN timed v USING (device_id)
WHERE o.order_id IS NOT NULL AND v.cart_products IS NULL AND o.time_stamp - v.time_stamp BETWEEN 0 AND 3600
    AND list_contains(list_transform(o.cart_products, lambda i: i.product_id), v.product_id)"""
