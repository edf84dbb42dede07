"""Gold-layer queries for the sales, product and audience dashboards."""

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators import sales
from cartwake.operators.agents import with_agent_attributes
from cartwake.operators.baskets import frequent_product_pairs
from cartwake.operators.currency import implied_rates, revenue_in_reporting_currency
from cartwake.operators.events import prepare_events, exclude_existing_events
from cartwake.operators.geo import GEO_COLUMNS
from cartwake.operators.ledger import compare_daily_totals
from cartwake.operators.orders import (
    cart_lines,
    latest_orders,
    order_totals,
    revenue_by,
)
from cartwake.plans.daily_revenue import DailyRevenue
from cartwake.plans.gold import publish_gold
from cartwake.plans.raw_report import report_revenue_by_country
from cartwake.queries import inputs
from cartwake.queries.shared_sql import (
    LINES,
    MESSAGE_LINES,
    ORDERS_AND_REVENUE,
    PRODUCTS,
    RANGES,
    UNITS_AND_REVENUE,
    user_agent_attributes_sql,
    order_lines_sql,
    geolocation_sql,
    money_sql,
    silver_sql,
    strip_sql,
)
from cartwake.sources.datasets import resolve_input_location, read_input
from cartwake.sources.lake import GOLD, Lake

REPORTING_CURRENCY = "EUR"

_LOCATED_LINES = f"{LINES}, {RANGES}, placed AS ({geolocation_sql('lines')})"


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_orders(inputs.events(spark, data_dir))


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales KPIs per currency: revenue, units, orders, customers and mean order value."""
    return sales.sales_kpis(inputs.lines(spark, data_dir))


SALES_KPIS_SQL = f"""
WITH {LINES}
SELECT currency, revenue, units, orders, customers, revenue::DOUBLE / orders AS mean_order_value
FROM (SELECT currency, {UNITS_AND_REVENUE}, count(DISTINCT order_key) AS orders, count(DISTINCT customer) AS customers
      FROM lines GROUP BY currency)"""


def customer_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and cumulative customers by first order date."""
    return sales.customer_acquisition(_orders(spark, data_dir))


CUSTOMER_ACQUISITION_SQL = f"""
WITH {LINES}
SELECT order_day, count(*) AS new_customers, (sum(count(*)) OVER (ORDER BY order_day))::BIGINT AS total_customers
FROM (SELECT min(order_day) AS order_day FROM lines WHERE customer IS NOT NULL GROUP BY customer) GROUP BY order_day"""


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by visitor country."""
    return revenue_by(inputs.located_lines(spark, data_dir), "country")


REVENUE_BY_COUNTRY_SQL = f"""
WITH {_LOCATED_LINES} SELECT country, currency, {ORDERS_AND_REVENUE} FROM placed GROUP BY ALL"""


def revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by day."""
    return revenue_by(inputs.lines(spark, data_dir), "order_day")


REVENUE_DAILY_SQL = f"WITH {LINES} SELECT order_day, currency, {ORDERS_AND_REVENUE} FROM lines GROUP BY ALL"


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each currency, with their names."""
    return sales.top_products(
        inputs.lines(spark, data_dir), inputs.products(spark, data_dir)
    )


TOP_PRODUCTS_SQL = f"""
WITH {LINES}, {PRODUCTS}
SELECT currency, (row_number() OVER (PARTITION BY currency ORDER BY revenue DESC, product_id))::INTEGER AS revenue_rank,
       product_id, product_name, units, revenue
FROM (SELECT currency, product_id, {UNITS_AND_REVENUE} FROM lines WHERE product_id <> 0 GROUP BY ALL)
LEFT JOIN products USING (product_id)
QUALIFY revenue_rank <= 10"""


def sales_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average units sold per day for each product, from its first sale to its last."""
    return sales.sales_velocity(inputs.lines(spark, data_dir))


SALES_VELOCITY_SQL = f"""
WITH {LINES}
SELECT product_id, coalesce(sum(amount), 0)::BIGINT AS units, min(order_day) AS first_day, max(order_day) AS last_day,
       units / (max(order_day) - min(order_day) + 1) AS units_per_day
FROM lines WHERE product_id <> 0 GROUP BY product_id"""


def _preference_sql(name: str, option_labels: str) -> str:
    return f"""
        WITH {LINES}
        SELECT list_filter("option", lambda o: o.value_label IS NOT NULL
                           AND lower({strip_sql("o.option_label")}) IN ({option_labels}))[1].value_label AS {name},
               currency, count(*) AS lines, {UNITS_AND_REVENUE}
        FROM lines GROUP BY 1, 2"""


def material_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and revenue by selected material."""
    return sales.material_preference(inputs.lines(spark, data_dir))


MATERIAL_PREFERENCE_SQL = _preference_sql("material", "'alloy'")


def gemstone_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and revenue by selected gemstone."""
    return sales.gemstone_preference(inputs.lines(spark, data_dir))


GEMSTONE_PREFERENCE_SQL = _preference_sql("gemstone", "'diamond', 'stone'")


def revenue_by_region_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by city, with rollup subtotals for region, country and currency."""
    return sales.revenue_by_region_city(
        order_totals(inputs.located_lines(spark, data_dir), *GEO_COLUMNS)
    )


REVENUE_BY_REGION_CITY_SQL = f"""
WITH {_LOCATED_LINES}
SELECT currency,
       CASE grouping(country, region, city) WHEN 0 THEN 'city' WHEN 1 THEN 'region' WHEN 3 THEN 'country'
            ELSE 'total' END AS geo_level,
       country, region, city, {ORDERS_AND_REVENUE}
FROM placed GROUP BY currency, ROLLUP (country, region, city)"""


def sales_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by device class."""
    return revenue_by(
        cart_lines(with_agent_attributes(_orders(spark, data_dir))), "device_class"
    )


SALES_BY_DEVICE_SQL = f"""
WITH {LINES} SELECT device_class, currency, {ORDERS_AND_REVENUE} FROM ({user_agent_attributes_sql("lines")}) GROUP BY ALL"""


def sales_by_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by browser family."""
    return revenue_by(
        cart_lines(with_agent_attributes(_orders(spark, data_dir))), "browser_family"
    )


SALES_BY_BROWSER_SQL = f"""
WITH {LINES} SELECT browser_family, currency, {ORDERS_AND_REVENUE} FROM ({user_agent_attributes_sql("lines")}) GROUP BY ALL"""


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, reconcile and publish all dashboard tables in one run, returning each table's row count and checksum."""
    sources = (
        resolve_input_location(spark, data_dir, name)
        for name in ("bronze_events", "product_catalog", "ip_ranges")
    )
    return publish_gold(spark, *sources, Lake.scratch(spark).path(GOLD))


GOLD_PUBLISH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, {money_sql(checksum_expr)} AS revenue_checksum FROM ({statement})"
    for name, statement, checksum_expr in (
        ("sales_kpis", SALES_KPIS_SQL, "sum(revenue)"),
        ("customer_acquisition", CUSTOMER_ACQUISITION_SQL, "0"),
        ("revenue_by_country", REVENUE_BY_COUNTRY_SQL, "sum(revenue)"),
        ("revenue_daily", REVENUE_DAILY_SQL, "sum(revenue)"),
        ("top_products", TOP_PRODUCTS_SQL, "sum(revenue)"),
        ("sales_velocity", SALES_VELOCITY_SQL, "0"),
        ("material_preference", MATERIAL_PREFERENCE_SQL, "sum(revenue)"),
        ("gemstone_preference", GEMSTONE_PREFERENCE_SQL, "sum(revenue)"),
        ("revenue_by_region_city", REVENUE_BY_REGION_CITY_SQL, "sum(revenue)"),
        ("sales_by_device", SALES_BY_DEVICE_SQL, "sum(revenue)"),
        ("sales_by_browser", SALES_BY_BROWSER_SQL, "sum(revenue)"),
    )
)


def gold_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily revenue from Bronze, refresh it incrementally with staged events, and return a before/after diff."""
    lake = Lake.scratch(spark)
    revenue = DailyRevenue(lake["order_ledger"], lake["revenue_daily"])
    bronze = read_input(spark, data_dir, "bronze_events")
    revenue.apply(prepare_events(bronze))
    previous_totals = revenue.daily.read()
    revenue.apply(
        prepare_events(
            exclude_existing_events(
                read_input(spark, data_dir, "staged_events"), bronze
            )
        )
    )
    return compare_daily_totals(previous_totals, revenue.daily.read())


GOLD_DAILY_REFRESH_SQL = f"""
WITH {LINES},
all_events AS (
    SELECT * FROM bronze_events
    UNION ALL SELECT * EXCLUDE (batch_id) FROM staged_events ANTI JOIN bronze_events USING (event_id)),
all_silver AS ({silver_sql("all_events")}),
old_days AS (SELECT order_day, currency, {ORDERS_AND_REVENUE} FROM lines GROUP BY ALL),
new_days AS (SELECT order_day, currency, {ORDERS_AND_REVENUE} FROM ({order_lines_sql("all_silver")}) GROUP BY ALL)
SELECT coalesce(o.order_day, n.order_day) AS order_day, coalesce(o.currency, n.currency) AS currency,
       o.orders AS orders_before, o.revenue AS revenue_before, n.orders AS orders_after, n.revenue AS revenue_after,
       CASE WHEN o.orders IS NULL THEN 'inserted' WHEN n.orders IS NULL THEN 'deleted'
            WHEN o.orders = n.orders AND o.revenue = n.revenue THEN 'unchanged' ELSE 'updated' END AS change
FROM old_days o FULL JOIN new_days n ON o.order_day = n.order_day AND o.currency IS NOT DISTINCT FROM n.currency"""


def raw_to_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by country from raw messages: parse, clean, extract orders, parse prices and geolocate."""
    ranges = read_input(spark, data_dir, "ip_ranges")
    return report_revenue_by_country(
        inputs.messages(spark, data_dir), ranges, Lake.scratch(spark)
    )


RAW_TO_REVENUE_BY_COUNTRY_SQL = f"""
WITH {MESSAGE_LINES}, {RANGES} SELECT country, currency, {ORDERS_AND_REVENUE} FROM ({geolocation_sql("lines")}) GROUP BY ALL"""


def market_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week revenue growth per region to identify fast-growing markets."""
    return sales.market_growth(inputs.located_lines(spark, data_dir))


MARKET_GROWTH_SQL = f"""
WITH {_LOCATED_LINES},
weeks AS (
    SELECT currency, country, region, date_trunc('week', order_day)::DATE AS week_start,
           {money_sql("sum(revenue)")} AS revenue
    FROM placed GROUP BY ALL)
SELECT w.*, {money_sql("p.revenue")} AS previous_revenue,
       CASE WHEN p.revenue > 0 THEN (w.revenue - p.revenue)::DOUBLE / p.revenue::DOUBLE END AS growth
FROM weeks w LEFT JOIN weeks p ON p.week_start = w.week_start - 7 AND p.currency IS NOT DISTINCT FROM w.currency
    AND p.country IS NOT DISTINCT FROM w.country AND p.region IS NOT DISTINCT FROM w.region"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by first order week."""
    return sales.cohort_retention(_orders(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH {LINES},
active AS (SELECT DISTINCT customer, date_trunc('week', order_day)::DATE AS week FROM lines WHERE customer IS NOT NULL),
cohorts AS (
    SELECT customer, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM active GROUP BY customer)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(*) AS customers, cohort_size,
       count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (customer) GROUP BY cohort_week, weeks_since, cohort_size"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    return frequent_product_pairs(_orders(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {LINES},
items AS (
    SELECT order_key, product_id, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT event_id AS order_key, product_id FROM lines WHERE product_id <> 0))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both, a.orders AS orders_a,
       b.orders AS orders_b, count(*) * (SELECT count(DISTINCT order_key) FROM items) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.order_key = b.order_key AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) >= 2"""


def implied_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each currency's exchange rate to EUR from the prices of identical items across stores."""
    return implied_rates(inputs.events(spark, data_dir), REPORTING_CURRENCY)


def revenue_single_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day and country, converted to EUR at the exchange rates implied by store prices."""
    rates = implied_exchange_rates(spark, data_dir)
    return revenue_in_reporting_currency(
        inputs.located_lines(spark, data_dir), rates, REPORTING_CURRENCY
    )


EXACT_UNCONVERTED_REVENUE = f"WITH {_LOCATED_LINES} SELECT order_day, country, store_id, currency, revenue FROM placed"
