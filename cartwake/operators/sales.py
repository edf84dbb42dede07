"""Sales reports over order lines.

Revenue is always grouped by the store's raw currency value and never summed across currencies. Lines
with a missing grouping value fall into a null group, so every complete breakdown reconciles with `sales_kpis`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions.money import MONEY_TYPE, sum_money, sum_units
from cartwake.functions.text import strip
from cartwake.functions.time import start_of_week
from cartwake.operators.geo import GEO_COLUMNS
from cartwake.operators.joins import lookup_join
from cartwake.operators.orders import has_known_product_id, order_revenue_aggs
from cartwake.schemas import ORDER_KEY

# Cart option labels that identify an item's metal and gemstones.
MATERIAL_LABELS = ("alloy",)
GEMSTONE_LABELS = ("diamond", "stone")


def _units_revenue_aggs() -> list[Column]:
    return [sum_units("amount").alias("units"), sum_money("revenue").alias("revenue")]


def sales_kpis(lines: DataFrame) -> DataFrame:
    """Compute revenue, units, orders, customers and average order value per currency."""
    return (
        lines.groupBy(*ORDER_KEY, "customer", "currency")
        .agg(*_units_revenue_aggs())
        .groupBy("currency")
        .agg(
            sum_money("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            F.count("*").alias("orders"),
            F.count_distinct("customer").alias("customers"),
        )
        .withColumn("mean_order_value", F.expr("double(revenue) / orders"))
    )


def customer_acquisition(orders: DataFrame) -> DataFrame:
    """Count new and cumulative customers by first order date. Accepts orders or order lines."""
    # The unpartitioned window has only one row per day, so its single task stays small regardless of traffic.
    cumulative_window = Window.orderBy("order_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        orders.where("customer IS NOT NULL")
        .groupBy("customer")
        .agg(F.min("order_day").alias("order_day"))
        .groupBy("order_day")
        .agg(F.count("*").alias("new_customers"))
        .withColumn("total_customers", F.sum("new_customers").over(cumulative_window))
    )


def top_products(lines: DataFrame, products: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` products by revenue in each currency, with names from `products`."""
    # Spark applies the rank limit in each task before the shuffle, so no task collects all of a currency's products.
    rank_window = Window.partitionBy("currency").orderBy(
        F.desc("revenue"), "product_id"
    )
    top_ranked = (
        lines.where(has_known_product_id())
        .groupBy("currency", "product_id")
        .agg(*_units_revenue_aggs())
        .withColumn("revenue_rank", F.row_number().over(rank_window))
        .where(F.col("revenue_rank") <= count)
    )
    enriched = lookup_join(
        top_ranked, products.select("product_id", "product_name"), ["product_id"]
    )
    return enriched.select(
        "currency", "revenue_rank", "product_id", "product_name", "units", "revenue"
    )


def sales_velocity(lines: DataFrame) -> DataFrame:
    """Compute average units sold per calendar day between each product's first and last sale, inclusive."""
    return (
        lines.where(has_known_product_id())
        .groupBy("product_id")
        .agg(
            sum_units("amount").alias("units"),
            F.min("order_day").alias("first_day"),
            F.max("order_day").alias("last_day"),
        )
        .withColumn(
            "units_per_day", F.expr("units / (date_diff(last_day, first_day) + 1)")
        )
    )


def option_preference(lines: DataFrame, name: str, labels: Sequence[str]) -> DataFrame:
    """Aggregate lines, units and revenue by the value of the first cart option matching the lowercase `labels`."""

    def is_matching_option(option: Column) -> Column:
        return option["value_label"].isNotNull() & F.lower(
            strip(option["option_label"])
        ).isin(*labels)

    option_value = F.get(F.filter("option", is_matching_option), 0)["value_label"]
    return lines.groupBy(option_value.alias(name), "currency").agg(
        F.count("*").alias("lines"), *_units_revenue_aggs()
    )


def material_preference(lines: DataFrame) -> DataFrame:
    """Aggregate lines, units and revenue by metal."""
    return option_preference(lines, "material", MATERIAL_LABELS)


def gemstone_preference(lines: DataFrame) -> DataFrame:
    """Aggregate lines, units and revenue by gemstone. Items with multiple gemstones are attributed to the first."""
    return option_preference(lines, "gemstone", GEMSTONE_LABELS)


def revenue_by_region_city(geolocated_totals: DataFrame) -> DataFrame:
    """Roll up `order_totals` by country, region and city. `geo_level` distinguishes subtotals from null locations."""
    grouping_sets = [
        ["currency", *GEO_COLUMNS[:depth]] for depth in range(len(GEO_COLUMNS) + 1)
    ]
    geo_level = F.get(
        F.lit([*reversed(GEO_COLUMNS), "total"]), F.bit_count(F.grouping_id())
    )
    return (
        geolocated_totals.groupingSets(grouping_sets, "currency", *GEO_COLUMNS)
        .agg(geo_level.alias("geo_level"), *order_revenue_aggs())
        .select("currency", "geo_level", *GEO_COLUMNS, "orders", "revenue")
    )


def market_growth(geolocated_lines: DataFrame) -> DataFrame:
    """Compute each region's weekly revenue and its growth over the previous calendar week."""
    market_keys = ("currency", "country", "region")
    weekly_window = Window.partitionBy(*market_keys).orderBy("week_start")
    is_consecutive_week = (
        F.date_diff("week_start", F.lag("week_start").over(weekly_window)) == 7
    )
    previous_revenue = F.when(
        is_consecutive_week, F.lag("revenue").over(weekly_window)
    ).otherwise(0)
    return (
        geolocated_lines.groupBy(
            *market_keys, start_of_week("order_day").alias("week_start")
        )
        .agg(sum_money("revenue").alias("revenue"))
        .withColumn("previous_revenue", previous_revenue.cast(MONEY_TYPE))
        .withColumn(
            "growth",
            F.expr(
                "if(previous_revenue > 0, double(revenue - previous_revenue) / double(previous_revenue), NULL)"
            ),
        )
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly customer retention for cohorts defined by first order week. Accepts orders or order lines."""
    # The set stays small: it holds at most one entry per calendar week, regardless of the customer's order count.
    return (
        orders.where("customer IS NOT NULL")
        .groupBy("customer")
        .agg(F.collect_set(start_of_week("order_day")).alias("weeks"))
        .select(
            F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
        )
        .groupBy(
            "cohort_week",
            F.expr("int(date_diff(week, cohort_week) div 7) AS weeks_since"),
        )
        .agg(F.count("*").alias("customers"))
        .withColumn(
            "cohort_size", F.max("customers").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.expr("customers / cohort_size"))
    )
