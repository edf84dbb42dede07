"""Build, reconcile and publish the Gold tables used by the dashboards."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake import schemas
from cartwake.functions.money import MONEY_TYPE, sum_money
from cartwake.operators import sales
from cartwake.operators.agents import Override, with_agent_attributes
from cartwake.operators.catalog import product_dim, product_names
from cartwake.operators.events import prepare_events
from cartwake.operators.geo import GEO_COLUMNS, RangeIndex
from cartwake.operators.orders import (
    cart_lines,
    latest_orders,
    order_totals,
    aggregate_order_totals,
)
from cartwake.plans.checks import ReconciliationError
from cartwake.plans.locate import read_range_index
from cartwake.session import materialize, stored
from cartwake.sources.datasets import read_location
from cartwake.sources.lake import GOLD, Lake
from cartwake.sources.release import Release

# Tables that count every order line exactly once, or once per `geo_level`.
COMPLETE_BREAKDOWNS = (
    "revenue_by_country",
    "revenue_daily",
    "material_preference",
    "gemstone_preference",
    "revenue_by_region_city",
    "sales_by_device",
    "sales_by_browser",
)
_ORDER_ATTRIBUTES = (
    "order_day",
    "customer",
    *GEO_COLUMNS,
    "device_class",
    "browser_family",
)
_FACT_COLUMNS = (
    *schemas.ORDER_KEY,
    "line_no",
    *_ORDER_ATTRIBUTES,
    "product_id",
    "option",
    "amount",
    "currency",
    "revenue",
)
_MAX_REPORTED_MISMATCHES = 10


def sales_facts(
    events: DataFrame, range_index: RangeIndex, overrides: Sequence[Override] = ()
) -> DataFrame:
    """Return order lines with all dimensions that the Gold tables group by."""
    return cart_lines(
        range_index.locate(with_agent_attributes(latest_orders(events), overrides))
    ).select(*_FACT_COLUMNS)


def gold_tables(facts: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Build the sales, product and audience dashboard tables, keyed by name."""
    # Aggregate lines to order level once, so each order-level breakdown shuffles only a few groups.
    totals = materialize(order_totals(facts, *_ORDER_ATTRIBUTES))
    return {
        "sales_kpis": sales.sales_kpis(facts),
        "customer_acquisition": sales.customer_acquisition(totals),
        "revenue_by_country": aggregate_order_totals(totals, "country"),
        "revenue_daily": aggregate_order_totals(totals, "order_day"),
        "top_products": sales.top_products(facts, products),
        "sales_velocity": sales.sales_velocity(facts),
        "material_preference": sales.material_preference(facts),
        "gemstone_preference": sales.gemstone_preference(facts),
        "revenue_by_region_city": sales.revenue_by_region_city(totals),
        "sales_by_device": aggregate_order_totals(totals, "device_class"),
        "sales_by_browser": aggregate_order_totals(totals, "browser_family"),
    }


def reconcile(tables: Mapping[str, DataFrame]) -> None:
    """Raise `ReconciliationError` unless each complete breakdown matches the `sales_kpis` revenue in every currency."""
    labels, amounts = [], []
    for name in COMPLETE_BREAKDOWNS:
        has_levels = "geo_level" in tables[name].columns
        labels += (
            [f"{name}/{level}" for level in (*GEO_COLUMNS, "total")]
            if has_levels
            else [name]
        )
        label = f"concat('{name}/', geo_level)" if has_levels else f"'{name}'"
        amounts.append(
            tables[name].selectExpr(f"{label} AS breakdown", "currency", "revenue")
        )
    amounts.append(
        tables["sales_kpis"].select(
            F.explode(F.lit(labels)), "currency", -F.col("revenue")
        )
    )
    differences = (
        reduce(DataFrame.union, amounts)
        .groupBy("breakdown", "currency")
        .agg(F.sum("revenue").alias("excess"))
    )
    if mismatches := differences.where("excess <> 0").take(_MAX_REPORTED_MISMATCHES):
        raise ReconciliationError(
            "; ".join(
                f"{name} is off by {excess} {currency}"
                for name, currency, excess in mismatches
            )
        )


def summarize(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and total `revenue` as a checksum of the build."""
    spark = next(iter(tables.values())).sparkSession
    null_revenue = F.lit(None).cast(MONEY_TYPE)
    placeholder_rows = spark.range(1).select(
        F.explode(F.lit(list(tables))).alias("table_name"),
        F.lit(0).alias("rows"),
        null_revenue.alias("revenue"),
    )
    table_rows = (
        table.select(
            F.lit(name),
            F.lit(1),
            "revenue" if "revenue" in table.columns else null_revenue,
        )
        for name, table in tables.items()
    )
    return (
        reduce(DataFrame.union, table_rows, placeholder_rows)
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_money("revenue").alias("revenue_checksum"),
        )
    )


def publish_gold(
    spark: SparkSession,
    bronze_path: str,
    catalog_path: str,
    ranges_path: str,
    gold_path: str,
    overrides: Sequence[Override] = (),
) -> DataFrame:
    """Build all Gold tables in a single pass over Bronze and return their summary (see `summarize`).

    The new build replaces the previous one only after it completes and passes reconciliation.
    """
    events = prepare_events(read_location(spark, bronze_path, schemas.BRONZE))
    products = product_dim(read_location(spark, catalog_path, schemas.CATALOG))
    tables = gold_tables(
        stored(sales_facts(events, read_range_index(spark, ranges_path), overrides)),
        products,
    )
    return summarize(Release(spark, gold_path).publish(tables, reconcile))


def publish_gold_from_silver(lake: Lake) -> dict[str, DataFrame]:
    """Write `order_lines` and publish the Gold tables, reusing Silver's geolocation and user-agent attributes."""
    catalog = lake["product_catalog"].read()
    order_lines = cart_lines(latest_orders(lake["silver_events"].read())).select(
        *_FACT_COLUMNS
    )
    lake["order_lines"].replace(product_names(catalog).attach(order_lines))
    tables = gold_tables(
        lake["order_lines"].read().select(*_FACT_COLUMNS), product_dim(catalog)
    )
    return Release(lake.spark, lake.path(GOLD)).publish(tables, reconcile)
