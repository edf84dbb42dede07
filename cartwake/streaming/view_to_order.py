"""Match streaming orders to the product views that preceded them.

Orders and views can arrive out of order and arbitrarily late, so every view must be retained indefinitely. A
stream-stream join would hold them all in the state store. Instead, they are appended to a Parquet log, and each
batch is joined with itself and with the log entries that are close to it in event time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwake.functions.time import HOUR, period_index
from cartwake.operators.events import is_order, is_view
from cartwake.operators.joins import lookup_join, semi_join_on_keys
from cartwake.operators.messages import parse_typed_events
from cartwake.operators.pruning import build_range_filter
from cartwake.schemas import MESSAGE_KEY
from cartwake.session import cached
from cartwake.sources.datasets import ensure_parallelism
from cartwake.sources.lake import Lake
from cartwake.sources.table import SourceOffset
from cartwake.streaming.runner import start_batches

LOOKBACK = HOUR
VIEWS_PER_SALT = 4096
_KEY = ["device_id", "product_id", "slice"]


def product_contacts(messages: DataFrame) -> DataFrame:
    """Extract product interactions: one row per view, and one per distinct product in each order message's cart."""
    events = parse_typed_events(
        messages, ("device_id", "product_id", "order_id", "cart_products")
    )
    cart_product_ids = F.array_distinct("cart_products.product_id").cast(
        "array<bigint>"
    )
    product_ids = F.when(is_order(), cart_product_ids).when(
        is_view(), F.array("product_id")
    )
    columns = (
        *MESSAGE_KEY,
        "device_id",
        F.col("time_stamp").cast("bigint"),
        is_order().alias("is_order"),
    )
    return events.select(
        *columns, F.explode_outer(product_ids).alias("product_id")
    ).dropna()


def _join_orders_to_views(order_source: DataFrame, view_source: DataFrame) -> DataFrame:
    """Join the orders in one `product_contacts` DataFrame to their preceding views in another.

    The join key includes a time bucket, so each order is compared with only two buckets of views. Skewed keys,
    such as a bot repeatedly viewing one product, are salted up to the default parallelism. Only the orders for
    those keys are replicated across salts.
    """
    time_bucket = period_index("time_stamp", LOOKBACK)
    message = F.struct(*MESSAGE_KEY, "time_stamp")
    views = (
        view_source.where("NOT is_order")
        .withColumn("slice", time_bucket)
        .select(*_KEY, message.alias("look"))
    )
    orders = order_source.where("is_order").withColumn(
        "slice", F.explode(F.array(time_bucket - 1, time_bucket))
    )

    parallelism = views.sparkSession.sparkContext.defaultParallelism
    required_salts = F.least(
        F.ceil(F.count("*") / VIEWS_PER_SALT), F.lit(parallelism)
    ).cast("int")
    skewed_keys = (
        views.groupBy(_KEY).agg(required_salts.alias("salts")).where("salts > 1")
    )
    num_salts = F.coalesce("salts", F.lit(1))
    views = lookup_join(views, skewed_keys, _KEY).select(
        *_KEY, "look", F.pmod(F.hash("look"), num_salts).alias("salt")
    )
    exploded_salt = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt")
    return (
        lookup_join(orders, skewed_keys, _KEY)
        .select(*_KEY, message.alias("sale"), exploded_salt)
        .join(views, [*_KEY, "salt"])
        .where(f"sale.time_stamp - look.time_stamp BETWEEN 0 AND {LOOKBACK}")
        .selectExpr(
            "sale.msg_partition AS order_partition",
            "sale.msg_offset AS order_offset",
            "look.msg_partition AS view_partition",
            "look.msg_offset AS view_offset",
            "device_id",
            "product_id",
            "sale.time_stamp - look.time_stamp AS seconds_before",
        )
    )


def views_before_orders(
    new_interactions: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Return the order-view pairs among `product_contacts` rows with at least one side in `new_interactions`.

    `history` is filtered to the devices and products in `new_interactions` and is never joined with itself.
    """
    if history is None:
        return _join_orders_to_views(new_interactions, new_interactions)
    relevant_history = semi_join_on_keys(
        history, new_interactions, ["device_id", "product_id"]
    )
    return _join_orders_to_views(
        new_interactions, new_interactions.unionByName(relevant_history)
    ).union(_join_orders_to_views(relevant_history, new_interactions))


def start_view_matching(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Match orders to views of their products within the preceding `LOOKBACK`, appending each pair exactly once."""
    pairs_table = lake["views_before_orders"]
    history_table = lake["product_contacts"]

    # Write the history last, so it never contains a batch whose pairs have not been committed yet.
    def process_batch(batch: DataFrame, offset: SourceOffset) -> None:
        with cached(product_contacts(ensure_parallelism(batch))) as new_interactions:
            history = (
                history_table.read(
                    build_range_filter(
                        new_interactions, "time_stamp", block=HOUR, margin=LOOKBACK
                    )
                )
                if history_table.exists()
                else None
            )
            pairs_table.append(views_before_orders(new_interactions, history), offset)
            history_table.append(new_interactions, offset)
        pairs_table.compact()
        history_table.compact()

    return start_batches(messages, process_batch, lake, "view_matching", interval)
