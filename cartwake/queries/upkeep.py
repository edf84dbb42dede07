"""Queries that seed a lake from a data directory, run a lake maintenance job, and report the results."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.operators.address_files import with_numeric_ip
from cartwake.operators.agents import ATTRIBUTES, device_class
from cartwake.operators.geo import GEO_COLUMNS
from cartwake.operators.messages import sparse_json
from cartwake.plans import customers
from cartwake.plans.agent_rules import store_rules
from cartwake.plans.delivery import Target, deliver
from cartwake.plans.refresh import refresh_lake
from cartwake.plans.repair import repair_messages
from cartwake.plans.rollouts import roll_out_edition
from cartwake.plans.silver import (
    SILVER,
    build_silver,
    merge_into_silver,
    publish_silver,
)
from cartwake.queries import inputs, shared_sql
from cartwake.queries.shared_sql import (
    USER_AGENT_COLUMNS,
    MESSAGES,
    RANGES,
    DUAL_STACK_RANGES,
    user_agent_attributes_sql,
    geolocation_sql,
)
from cartwake.schemas import MESSAGE_KEY, ORDER_KEY
from cartwake.session import run_concurrently
from cartwake.sources.datasets import resolve_input_location, read_input
from cartwake.sources.lake import Lake
from cartwake.sources.site import RecordedSite
from cartwake.streaming import enrich, ingest

_MERGED = f"""{shared_sql.SILVER}, staged AS ({shared_sql.silver_sql("staged_events")}),
merged AS (
    SELECT *, 1 AS delivery_no FROM silver
    UNION ALL BY NAME SELECT *, 2 AS delivery_no FROM staged ANTI JOIN silver USING (event_id))"""


def _publish_silver(lake: Lake, data_dir: str) -> None:
    sources = (
        resolve_input_location(lake.spark, data_dir, name)
        for name in ("bronze_events", "product_catalog", "ip_ranges")
    )
    publish_silver(lake.spark, *sources, lake.root)


def lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run topic ingestion, export, crawling, and the Silver and Gold updates, then return the stored order lines."""
    lake = Lake.scratch(spark)
    bronze_df, staged_df, catalog_df, ranges_df, responses_df = (
        read_input(spark, data_dir, name)
        for name in (
            "bronze_events",
            "staged_events",
            "product_catalog",
            "ip_ranges",
            "page_responses",
        )
    )
    run_concurrently(
        spark,
        lambda: ingest.seed_events(bronze_df, staged_df, lake),
        lambda: ingest.seed_catalog(catalog_df, lake),
        lambda: lake["ip_ranges"].replace(ranges_df),
    )
    refresh_lake(inputs.topic(spark, data_dir), lake, RecordedSite(responses_df))
    item_cols = ("product_id", "product_name", "amount", "currency", "revenue")
    audience_cols = ("country", "device_class", "browser_family")
    return (
        lake["order_lines"]
        .read()
        .select(
            *ORDER_KEY, "line_no", "order_day", "customer", *item_cols, *audience_cols
        )
    )


_ORDER_EVENT = (
    "store_id, order_id, time_stamp, event_time, cart_products, currency, product_id, option, ip, user_agent, "
    "coalesce(user_id_db, email_address, device_id) AS customer"
)
EXACT_REFRESHED_LINES = f"""
WITH {_MERGED}, {MESSAGES}, {RANGES},
everything AS (
    SELECT {_ORDER_EVENT}, [0, event_id] AS arrival FROM merged
    UNION ALL SELECT {_ORDER_EVENT}, [1, msg_partition, msg_offset] FROM timed),
lines AS ({shared_sql.order_lines_sql("everything", "time_stamp DESC, arrival DESC")}), placed AS ({geolocation_sql("lines")})
SELECT store_id, order_id, line_no, order_day, customer, product_id, amount, currency, revenue, country, device_class,
       browser_family
FROM ({user_agent_attributes_sql("placed")})"""


def warehouse_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver Silver to a plain Parquet target, merge the staged events, deliver twice more, and read the target."""
    lake = Lake.scratch(spark)
    target = Target(lake.path("warehouse"))
    build_silver(read_input(spark, data_dir, "bronze_events"), lake)
    deliver(lake[SILVER].read(), target)
    merge_into_silver(read_input(spark, data_dir, "staged_events"), lake, any_day=True)
    for _ in range(2):
        deliver(lake[SILVER].read(), target)
    delivered_df = spark.read.parquet(target.path).withColumn(
        "product_id", F.col("product_id_text")
    )
    return delivered_df.select(
        "event_id", "delivery_no", "event_time", "event_day", "customer", sparse_json()
    )


WAREHOUSE_DELIVERY_SQL = f"""
WITH {_MERGED}
SELECT event_id, delivery_no, event_time, event_time::DATE AS event_day, customer, {shared_sql.RECORD_JSON}
FROM (SELECT * REPLACE (product_id_text AS product_id) FROM merged)"""


def silver_customer_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer table, update it with the staged events, and enrich Silver events with customer metadata."""
    lake = Lake.scratch(spark)
    bronze_df = read_input(spark, data_dir, "bronze_events")
    staged_df = read_input(spark, data_dir, "staged_events")
    build_silver(bronze_df, lake)
    customers.update_customers(lake, bronze_df)
    merge_into_silver(staged_df, lake, any_day=True)
    customers.update_customers(lake, staged_df)
    customer_cols = (
        f"customer_{name}"
        for name in ("events", "devices", "email", "store_id", "orders")
    )
    enriched_df = customers.silver_with_customers(lake)
    return enriched_df.select(
        "event_id", "event_time", "customer", "first_seen", "last_seen", *customer_cols
    )


SILVER_CUSTOMER_METADATA_SQL = f"""
WITH {_MERGED}, lines AS ({shared_sql.order_lines_sql("merged")})
SELECT event_id, event_time, customer, first_seen, last_seen, c.events AS customer_events,
       c.devices AS customer_devices, c.email_address AS customer_email, c.store_id AS customer_store_id,
       c.orders AS customer_orders
FROM merged LEFT JOIN ({shared_sql.customers_sql("merged")}) c USING (customer)"""


def geo_edition_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll out the dual-stack IP range edition, then count events, reassigned events and orders per location."""
    lake = Lake.scratch(spark)
    catalog_df = read_input(spark, data_dir, "product_catalog")
    run_concurrently(
        spark,
        lambda: _publish_silver(lake, data_dir),
        lambda: ingest.seed_catalog(catalog_df, lake),
    )
    previous_geo_df = (
        lake[SILVER]
        .read()
        .select("event_id", F.struct(*GEO_COLUMNS).alias("old_place"))
    )
    roll_out_edition(read_input(spark, data_dir, "ip_range_lines"), lake)
    enrich.start_enrichment(inputs.topic(spark, data_dir), lake).awaitTermination()

    event_flags = {
        "events": F.lit(True),
        "ipv6_events": F.col("ip_version") == 6,
        "moved_events": F.col("old_place") != F.struct(*GEO_COLUMNS),
    }
    events_df = (
        with_numeric_ip(lake[SILVER].read())
        .join(previous_geo_df, "event_id")
        .withColumns(event_flags)
    )
    orders_df = (
        lake["order_lines"]
        .read()
        .where("line_no = 0")
        .selectExpr(*GEO_COLUMNS, "true AS orders")
    )
    live_events_df = (
        lake["live_silver_events"]
        .read()
        .selectExpr(*GEO_COLUMNS, "true AS live_events")
    )
    return (
        events_df.select(*GEO_COLUMNS, *event_flags)
        .unionByName(orders_df, allowMissingColumns=True)
        .unionByName(live_events_df, allowMissingColumns=True)
        .groupBy(*GEO_COLUMNS)
        .agg(
            *(
                F.count_if(name).alias(name)
                for name in (*event_flags, "orders", "live_events")
            )
        )
    )


GEO_EDITION_ROLLOUT_SQL = f"""
WITH {shared_sql.LINES}, {MESSAGES}, {RANGES}, {DUAL_STACK_RANGES},
counted AS (
    SELECT n.country, n.region, n.city, false AS is_live, n.ip_version,
           event_id IN (SELECT event_id FROM lines) AS wins,
           [o.country, o.region, o.city] IS DISTINCT FROM [n.country, n.region, n.city] AS has_moved
    FROM ({geolocation_sql("silver")}) o JOIN ({geolocation_sql("silver", "wide_ranges")}) n USING (event_id)
    UNION ALL BY NAME SELECT country, region, city, true AS is_live FROM ({geolocation_sql("timed", "wide_ranges")}))
SELECT country, region, city, count(*) FILTER (NOT is_live) AS events, count(*) FILTER (ip_version = 6) AS ipv6_events,
       count(*) FILTER (has_moved) AS moved_events, count(*) FILTER (wins) AS orders,
       count(*) FILTER (is_live) AS live_events
FROM counted GROUP BY ALL"""


def agent_rules_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and the user-agent table with the shop's custom rules, and return row counts per user agent."""
    lake = Lake.scratch(spark)
    store_rules(
        resources.files(__package__)
        .joinpath("shop_agent_rules.toml")
        .read_text("utf-8"),
        lake,
    )
    ingestion_query = ingest.start_ingestion(
        inputs.topic(spark, data_dir), lake, outputs=[ingest.USER_AGENTS]
    )
    run_concurrently(
        spark, ingestion_query.awaitTermination, lambda: _publish_silver(lake, data_dir)
    )

    agent_cols = ("user_agent_id", "user_agent_raw", *ATTRIBUTES, "device_class")
    silver_df = (
        lake[SILVER]
        .read()
        .withColumnRenamed("user_agent", "user_agent_raw")
        .where("user_agent_id IS NOT NULL")
    )
    streamed_df = (
        lake[ingest.USER_AGENTS].read().withColumn("device_class", device_class())
    )
    return (
        silver_df.selectExpr(*agent_cols, "true AS in_silver")
        .union(streamed_df.selectExpr(*agent_cols, "false"))
        .groupBy(*agent_cols)
        .agg(
            F.count_if("in_silver").alias("silver_rows"),
            F.count_if(~F.col("in_silver")).alias("stream_rows"),
        )
    )


_VERSION = r"([0-9]+(\.[0-9]+){0,2})?"
AGENT_RULES_ROLLOUT_SQL = f"""
WITH {shared_sql.SILVER}, {MESSAGES},
seen AS (
    SELECT user_agent, count(*) FILTER (in_silver) AS silver_rows, count(*) FILTER (NOT in_silver) AS stream_rows
    FROM (SELECT user_agent, true AS in_silver FROM silver UNION ALL SELECT user_agent, false FROM messages)
    WHERE user_agent IS NOT NULL GROUP BY ALL),
matched AS (
    SELECT *, contains(user_agent, 'Chatterly/') AS chat, contains(user_agent, 'fetchkit/') AS kit,
           contains(user_agent, 'Trident/7') AS trident, contains(user_agent, 'iphone') AS iphone
    FROM ({user_agent_attributes_sql("seen")})),
ruled AS (
    SELECT * REPLACE (
        CASE WHEN chat THEN 'Chatterly' WHEN kit THEN 'fetchkit' WHEN trident THEN 'IE'
             WHEN contains(user_agent, '; wv)') THEN 'WebView' ELSE browser_family END AS browser_family,
        CASE WHEN chat THEN regexp_extract(user_agent, 'Chatterly/{_VERSION}', 1)
             WHEN kit THEN regexp_extract(user_agent, 'fetchkit/{_VERSION}', 1)
             WHEN trident THEN '11.0' ELSE browser_version END AS browser_version,
        CASE WHEN kit THEN 'Spider' WHEN iphone THEN 'iPhone' ELSE device_family END AS device_family,
        coalesce(list_filter(['Nuvo', 'Zephra', 'Orlo'], lambda t: contains(user_agent, t))[1], device_brand)
            AS device_brand,
        if(iphone, 'iOS', os_family) AS os_family, if(iphone, 'iPhone', device_model) AS device_model,
        is_bot OR kit AS is_bot, is_mobile OR iphone AS is_mobile, is_touch_capable OR iphone AS is_touch_capable)
    FROM matched)
SELECT {USER_AGENT_COLUMNS},
       CASE WHEN is_bot THEN 'bot' WHEN is_tablet THEN 'tablet' WHEN is_mobile THEN 'mobile' WHEN is_pc THEN 'pc'
            ELSE 'other' END AS device_class, silver_rows, stream_rows
FROM ruled"""


def partial_message_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partially parsed messages with type mismatches repaired, plus counts of recovered and lost values."""
    repaired_df = repair_messages(inputs.messages(spark, data_dir), Lake.scratch(spark))
    return repaired_df.select(
        *MESSAGE_KEY, "recovered_values", "lost_values", sparse_json()
    )
