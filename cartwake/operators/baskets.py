"""Market basket analysis: products that are frequently ordered together.

Enumerating all pairs is quadratic in basket size, so a single wholesale order would dominate the cost.
Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006) avoids this without missing any pair: if two
products share two baskets, at least one of those is not the largest basket of either product. Each product
is therefore pruned from its largest basket. This empties the largest basket overall and leaves every other
basket with only the products that also appear in a larger one. Pruning can omit at most one shared basket
per pair, which is then recovered with a lookup join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwake.operators.joins import lookup_join
from cartwake.schemas import ORDER_KEY
from cartwake.session import materialize

# Limits how many products a single join key pairs with the rest of their basket.
_BLOCK_SIZE = 64


def _basket_items(orders: DataFrame) -> DataFrame:
    """Return one row per order and distinct product. The `basket` struct identifies the order and sorts by size."""
    products = F.array_distinct(
        F.filter("cart_products.product_id", lambda product_id: product_id != 0)
    )
    baskets = orders.select(
        *ORDER_KEY, products.cast("array<bigint>").alias("products")
    )
    basket_key = F.struct(F.size("products").alias("size"), *ORDER_KEY)
    return baskets.select(
        basket_key.alias("basket"), F.posexplode("products").alias("place", "product")
    )


def _count_candidate_pairs(pruned_items: DataFrame) -> DataFrame:
    """Count product pairs in the pruned baskets, salting the self-join to spread large baskets across tasks."""
    with_block_count = pruned_items.withColumn(
        "blocks", F.ceil(F.count("*").over(Window.partitionBy("basket")) / _BLOCK_SIZE)
    )
    left = with_block_count.selectExpr(
        "basket", "pmod(xxhash64(product), blocks) AS block", "product AS product_a"
    )
    right = with_block_count.selectExpr(
        "basket", "explode(sequence(0, blocks - 1)) AS block", "product AS product_b"
    )
    pairs = left.join(right.hint("shuffle_hash"), ["basket", "block"]).where(
        "product_a < product_b"
    )
    return pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("counted"))


def frequent_product_pairs(orders: DataFrame) -> DataFrame:
    """Return every product pair that appears in at least two orders from `latest_orders`, with its lift."""
    items = materialize(_basket_items(orders))
    basket_count = items.where("place = 0").count()
    items = items.drop("place")
    product_stats = items.groupBy("product").agg(
        F.count("*").alias("orders"), F.max("basket").alias("largest")
    )

    pairs = _count_candidate_pairs(
        lookup_join(items, product_stats, ["product"]).where("basket < largest")
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            product_stats.toDF(*(f"{name}_{side}" for name in product_stats.columns)),
            [f"product_{side}"],
        )

    # Only the smaller of the two products' largest baskets can contain both, so look up the other product in it.
    lookup_keys = {
        "basket": F.least("largest_a", "largest_b"),
        "product": F.expr("if(largest_a < largest_b, product_b, product_a)"),
    }
    return (
        lookup_join(
            pairs.withColumns(lookup_keys),
            items.withColumn("uncounted", F.lit(1)),
            ["basket", "product"],
        )
        .selectExpr(
            "product_a",
            "product_b",
            "counted + coalesce(uncounted, 0) AS orders_both",
            "orders_a",
            "orders_b",
        )
        .where("orders_both >= 2")
        .withColumn(
            "lift",
            F.expr(
                f"double(orders_both) * {basket_count} / (double(orders_a) * orders_b)"
            ),
        )
    )
