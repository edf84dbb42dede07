"""Queries that build and profile the Silver layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cartwake.functions.money import parse_price
from cartwake.operators import audits, customers
from cartwake.operators.geo import LOCATION_COLUMNS
from cartwake.plans.silver import (
    build_silver,
    merge_into_silver,
    select_event_columns,
    silver_rows,
    untimed_rows,
)
from cartwake.queries import inputs, shared_sql
from cartwake.queries.shared_sql import (
    LINES,
    PRODUCTS,
    RANGES,
    SILVER,
    user_agent_attributes_sql,
    geolocation_sql,
    price_sql,
    silver_sql,
)
from cartwake.schemas import EVENT
from cartwake.sources.datasets import read_input
from cartwake.sources.lake import Lake


def _select_core_columns(events: DataFrame) -> DataFrame:
    time_cols = ("event_time", "event_day", "local_clock")
    id_cols = ("store_id", "device_id", "customer")
    return select_event_columns(
        events,
        "event_id",
        *time_cols,
        "collection",
        *id_cols,
        "product_id",
        "order_id",
        "cart_items",
    )


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicate and cast Bronze events, quarantining those without a valid timestamp."""
    bronze_df = read_input(spark, data_dir, "bronze_events")
    Lake.scratch(spark)["quarantined_events"].replace(untimed_rows(bronze_df))
    return silver_rows(bronze_df, _select_core_columns)


SILVER_EVENTS_SQL = f"""
WITH {SILVER}
SELECT event_id, event_time, event_time::DATE AS event_day,
       CASE WHEN strftime(try_cast(local_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = local_time
            THEN try_cast(local_time AS TIMESTAMP) END AS local_clock,
       collection, store_id, device_id, customer, product_id, order_id,
       coalesce(len(cart_products), 0)::INTEGER AS cart_items
FROM silver"""


def silver_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver events partitioned by day, enriched with product name, user-agent attributes and location."""
    enrich = inputs.enrichment(spark, data_dir)
    event_cols = (
        "event_id",
        "event_time",
        "event_day",
        "store_id",
        "customer",
        "product_id",
        "product_name",
    )
    ua_cols = ("user_agent_id", "browser_family", "os_family", "device_class")
    lake = Lake.scratch(spark)
    bronze_df = read_input(spark, data_dir, "bronze_events")
    build_silver(
        bronze_df,
        lake,
        lambda df: select_event_columns(
            enrich(df), *event_cols, *ua_cols, *LOCATION_COLUMNS
        ),
    )
    return lake["silver_events"].read()


SILVER_ENRICHED_SQL = f"""
WITH {SILVER}, {PRODUCTS}, {RANGES}, placed AS ({geolocation_sql("silver")})
SELECT event_id, event_time, event_time::DATE AS event_day, store_id, customer, product_id, product_name,
       user_agent_id, browser_family, os_family, device_class, country, region, city, latitude, longitude
FROM ({user_agent_attributes_sql("placed")}) LEFT JOIN products USING (product_id)"""


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily match rates for product name, browser and country. A drop indicates a stale lookup."""
    return audits.enrichment_coverage(
        inputs.enrichment(spark, data_dir)(inputs.events(spark, data_dir))
    )


ENRICHMENT_COVERAGE_SQL = f"""
WITH {SILVER}, {PRODUCTS}, {RANGES}, placed AS ({geolocation_sql("silver")})
SELECT event_day, lookup, count(*) AS events, count(answer) AS matched, count(answer) / count(*) AS coverage
FROM (SELECT event_time::DATE AS event_day, unnest(['product', 'agent', 'address']) AS lookup,
             unnest([product_id::VARCHAR, user_agent, ip]) AS question,
             unnest([product_name, nullif(browser_family, 'Other'), country]) AS answer
      FROM ({user_agent_attributes_sql("placed")}) LEFT JOIN products USING (product_id))
WHERE question IS NOT NULL GROUP BY event_day, lookup"""


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from Bronze, merge in the staged events, and report the events added per day."""
    lake = Lake.scratch(spark)
    build_silver(
        read_input(spark, data_dir, "bronze_events"), lake, _select_core_columns
    )
    before_df = (
        lake["silver_events"]
        .read()
        .groupBy("event_day")
        .agg(F.count("*").alias("events_before"))
    )
    merge_into_silver(
        read_input(spark, data_dir, "staged_events"),
        lake,
        _select_core_columns,
        any_day=True,
    )
    aggregations = (
        F.count("*").alias("events_after"),
        F.count_distinct("device_id").alias("devices_after"),
    )
    after_df = lake["silver_events"].read().groupBy("event_day").agg(*aggregations)
    added_expr = "events_after - events_before AS events_added"
    joined_df = after_df.join(before_df, "event_day", "left").fillna(
        {"events_before": 0}
    )
    return joined_df.selectExpr(
        "event_day", "events_before", added_expr, "events_after", "devices_after"
    )


SILVER_INCREMENTAL_MERGE_SQL = f"""
WITH {SILVER}, staged AS ({silver_sql("staged_events")})
SELECT event_time::DATE AS event_day, count(*) FILTER (NOT added) AS events_before,
       count(*) FILTER (added) AS events_added, count(*) AS events_after, count(DISTINCT device_id) AS devices_after
FROM (SELECT event_time, device_id, false AS added FROM silver
      UNION ALL SELECT event_time, device_id, true FROM staged ANTI JOIN silver USING (event_id))
GROUP BY ALL"""


def price_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct page and cart item price string in Bronze into an exact decimal."""
    raw_price = F.explode(
        F.array_append(F.coalesce("cart_products.price", F.array()), F.col("price"))
    )
    prices_df = (
        read_input(spark, data_dir, "bronze_events")
        .select(raw_price.alias("price_text"))
        .distinct()
    )
    return prices_df.where("price_text <> ''").withColumn(
        "price", parse_price(F.col("price_text"))
    )


PRICE_NORMALIZE_SQL = f"""
SELECT price_text, {price_sql("price_text")} AS price
FROM (SELECT price AS price_text FROM bronze_events UNION SELECT unnest(cart_products).price FROM bronze_events)
WHERE price_text <> ''"""


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table: one row per order and cart item, with its revenue."""
    order_cols = ("event_id", "order_day", "customer")
    item_cols = ("product_id", "amount", "currency", "unit_price", "revenue")
    return inputs.lines(spark, data_dir).select(
        "store_id", "order_id", "line_no", *order_cols, *item_cols
    )


ORDER_LINES_SQL = f"""
WITH {LINES}
SELECT store_id, order_id, line_no, event_id, order_day, customer, product_id, amount, currency, unit_price, revenue
FROM lines"""


def order_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resent and changed orders per store, which cause revisions to published revenue."""
    return audits.order_restatements(inputs.events(spark, data_dir))


ORDER_RESTATEMENTS_SQL = f"""
WITH {SILVER}
SELECT store_id, count(*) AS orders, count(*) FILTER (len(carts) > 1) AS resent,
       count(*) FILTER (carts[1] IS DISTINCT FROM carts[-1]) AS changed_cart, count(*) FILTER (days > 1) AS changed_day
FROM (SELECT store_id, list(cart_products ORDER BY time_stamp, event_id) AS carts,
             count(DISTINCT event_time::DATE) AS days
      FROM silver WHERE order_id IS NOT NULL AND cart_products IS NOT NULL GROUP BY store_id, order_id)
GROUP BY store_id"""


def customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer, with activity metrics and the latest contact details."""
    return customers.customer_dim(inputs.events(spark, data_dir))


CUSTOMER_DIM_SQL = f"WITH {LINES} {shared_sql.customers_sql('silver')}"


def bronze_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each Bronze event field by event type."""
    return audits.field_profile(read_input(spark, data_dir, "bronze_events"))


_FIELD_LENGTHS = " UNION ALL ".join(
    f"""SELECT collection, '{field.name}' AS field_name,
               len("{field.name}"{"" if isinstance(field.dataType, ArrayType) else "::VARCHAR"}) AS size FROM once"""
    for field in EVENT
)

BRONZE_FIELD_PROFILE_SQL = f"""
WITH once AS (SELECT DISTINCT ON (event_id) * FROM bronze_events)
SELECT collection, field_name, count(*) AS events, count(*) FILTER (size IS NULL) AS null_values,
       count(*) FILTER (size = 0) AS empty_values, count(*) FILTER (size > 0) AS filled_values
FROM ({_FIELD_LENGTHS}) GROUP BY ALL"""
