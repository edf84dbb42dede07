"""Build orders and order lines from events.

The tracker resends an order whenever its confirmation page is reloaded or its cart changes.
Orders are keyed by store and `order_id`, and the latest event with a cart is the source of truth.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions.money import line_total, parse_price, sum_money
from cartwake.operators.events import has_cart
from cartwake.schemas import ORDER_KEY

# Message fields required to build orders, in addition to the timestamp.
ORDER_FIELDS = (*ORDER_KEY, "cart_products", "currency")


def latest_orders(
    events: DataFrame, tiebreakers: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Return the latest event with a cart for each order, by `time_stamp` and then `tiebreakers`.

    Each column is aggregated separately, so column pruning can skip those not used downstream.
    """
    value_cols = [name for name in events.columns if name not in ORDER_KEY]
    # Events without a cart get a null recency, which `max_by` ignores. A filter would disable codegen for the scan.
    return (
        events.where("order_id IS NOT NULL")
        .withColumn(
            "_recency", F.when(has_cart(), F.struct("time_stamp", *tiebreakers))
        )
        .groupBy("order_id", "store_id")
        .agg(
            *(F.expr(f"max_by(`{name}`, _recency) AS `{name}`") for name in value_cols)
        )
        .where("time_stamp IS NOT NULL")
        .withColumnRenamed("event_day", "order_day")
    )


def cart_lines(carts: DataFrame) -> DataFrame:
    """Explode `cart_products` to one row per item, with `line_no`, `unit_price` and `revenue`.

    The item's `product_id`, `amount` and `option` override the event's, as does its `currency` if
    not null. All other columns pass through.
    """
    item = F.col("_item")
    return (
        carts.select("*", F.posexplode("cart_products").alias("line_no", "_item"))
        .withColumns(
            {
                "product_id": item["product_id"].cast("bigint"),
                "amount": item["amount"].cast("bigint"),
                "option": item["option"],
                "currency": F.coalesce(item["currency"], "currency"),
                "unit_price": parse_price(item["price"]),
            }
        )
        .withColumn("revenue", line_total(F.col("amount"), F.col("unit_price")))
        .drop("_item", "cart_products", "cart_items")
    )


def order_lines(events: DataFrame) -> DataFrame:
    """Build the sales fact table: one row per order and cart item, with the columns of the order's latest event."""
    return cart_lines(latest_orders(events))


def has_known_product_id() -> Column:
    """Check whether a line has a known product ID. The tracker sends 0 for unknown products."""
    return F.col("product_id") != 0


def order_totals(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Sum `revenue` per order and currency. The total is null if every line's revenue is null.

    `group_cols` must be constant within an order. The output of `order_lines` is already
    partitioned by order, so aggregating it needs no shuffle.
    """
    return lines.groupBy(*ORDER_KEY, *group_cols, "currency").agg(
        F.sum("revenue").alias("revenue")
    )


def order_revenue_aggs() -> list[Column]:
    """Return the order count and revenue aggregate expressions for `order_totals` rows."""
    return [F.count("*").alias("orders"), sum_money("revenue").alias("revenue")]


def aggregate_order_totals(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate `order_totals` rows into order count and revenue by `group_cols` and currency."""
    return totals.groupBy(*group_cols, "currency").agg(*order_revenue_aggs())


def revenue_by(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate order lines into order count and revenue by order-level `group_cols` and currency."""
    return aggregate_order_totals(order_totals(lines, *group_cols), *group_cols)
