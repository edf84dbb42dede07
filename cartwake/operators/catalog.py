"""Product catalog maintenance: discover products in events and merge in crawled names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions.text import empty_to_null, to_integer
from cartwake.operators.events import count_events, has_cart, is_view
from cartwake.operators.joins import Dimension, lookup_join, semi_join_on_keys
from cartwake.operators.pruning import build_range_filter
from cartwake.schemas import MESSAGE_KEY

# Message fields that must be parsed to extract product mentions.
MENTION_FIELDS = ("cart_products", "product_id", "current_url")

_PRODUCT_ID_BLOCK_SIZE = 2**16


def product_mentions(cleaned: DataFrame, *keys: str) -> DataFrame:
    """Return one row per product mention in cleaned events that have a URL, with the event's `keys`.

    Events with a cart yield their non-zero item ids. The root product id is used only for events
    without a cart, and only if it is an integer.
    """
    cart_ids = F.col("cart_products.product_id").cast("array<bigint>")
    return (
        cleaned.where("current_url IS NOT NULL")
        .select(
            *keys,
            F.when(has_cart(), "cart").otherwise("root").alias("origin"),
            F.coalesce(cart_ids, F.array(to_integer("product_id"))).alias("ids"),
            "current_url",
        )
        .select(
            *keys,
            "origin",
            "current_url",
            F.posexplode_outer("ids").alias("item_pos", "product_id"),
        )
        .where("product_id IS NOT NULL AND (origin = 'root' OR product_id <> 0)")
        .select(*keys, "item_pos", "origin", "product_id", "current_url")
    )


def product_log(cleaned: DataFrame) -> DataFrame:
    """Return each staged batch's products, marked as not crawled, with the URL of their latest mention."""
    return (
        product_mentions(cleaned, "batch_id", "event_id")
        .groupBy("batch_id", "product_id")
        .agg(
            F.max_by("current_url", "event_id").alias("current_url"),
            F.lit(False).alias("is_crawl"),
        )
    )


def latest_mentions(cleaned: DataFrame) -> DataFrame:
    """Return the message key and URL of each product's latest mention."""
    message_key = F.struct(*MESSAGE_KEY)
    return (
        product_mentions(cleaned, *MESSAGE_KEY)
        .groupBy("product_id")
        .agg(
            F.max(message_key).alias("last_mention"),
            F.max_by("current_url", message_key).alias("current_url"),
        )
    )


def products_among(catalog: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter `catalog` to the products in `batch`. Use as a pre-filter to avoid shuffling unrelated rows."""
    ids = batch.select("product_id").dropna()
    return semi_join_on_keys(
        catalog.where(
            build_range_filter(ids, "product_id", block=_PRODUCT_ID_BLOCK_SIZE)
        ),
        ids,
        ["product_id"],
    )


def product_dim(catalog: DataFrame) -> DataFrame:
    """Build the product dimension, merging duplicate and conflicting catalog rows into one row per product."""
    return (
        catalog.where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            F.max(empty_to_null("current_url")).alias("current_url"),
            F.expr("bool_or(is_crawl IS TRUE) AS is_crawl"),
            F.max(empty_to_null("product_name")).alias("product_name"),
            F.count("*").alias("catalog_rows"),
        )
    )


def product_names(catalog: DataFrame) -> Dimension:
    """Build a lookup of non-empty product names, keyed by `product_id`."""
    names = catalog.where("product_name <> '' AND product_id IS NOT NULL").groupBy(
        "product_id"
    )
    return Dimension.measured(
        names.agg(F.max("product_name").alias("product_name")), "product_id"
    )


def to_tracked_catalog(catalog: DataFrame) -> DataFrame:
    """A catalog in the form that the stream maintains: one row per product, none mentioned yet."""
    null_mention_expr = "CAST(NULL AS STRUCT<msg_partition: BIGINT, msg_offset: BIGINT>) AS last_mention"
    return product_dim(catalog).selectExpr(
        "product_id",
        "current_url",
        "is_crawl",
        "product_name",
        "false AS is_new",
        null_mention_expr,
    )


def catalog_upserts(tracked_catalog: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return the rows to upsert into `tracked_catalog`, given the output of `latest_mentions`.

    Crawled products are never updated. Mentions no newer than the stored one are ignored,
    so the upsert is idempotent on replay and independent of batch boundaries.
    """
    stored = tracked_catalog.select("product_id", F.struct("*").alias("stored"))
    return (
        mentions.join(stored, "product_id", "left")
        .where(
            "stored.is_crawl IS NOT TRUE AND (stored.last_mention IS NULL OR last_mention > stored.last_mention)"
        )
        .selectExpr(
            "product_id",
            "current_url",
            "false AS is_crawl",
            "stored.product_name",
            "stored.is_new IS NOT FALSE AS is_new",
            "last_mention",
        )
    )


def is_pending() -> Column:
    """Return whether a catalog row is pending a crawl. Includes empty URLs, which fail and are then marked crawled."""
    return F.expr(
        "is_crawl IS NOT TRUE AND product_id IS NOT NULL AND current_url IS NOT NULL"
    )


def pending_pages(catalog: DataFrame, max_products: int | None = None) -> DataFrame:
    """Count `pending_rows` per product and URL, optionally limited to the `max_products` lowest pending ids."""
    pending = catalog.where(is_pending())
    if max_products is not None:
        lowest_ids = (
            pending.select("product_id")
            .distinct()
            .orderBy("product_id")
            .limit(max_products)
        )
        pending = lookup_join(pending, lowest_ids, ["product_id"], "left_semi")
    return pending.groupBy("product_id", "current_url").agg(
        F.count("*").alias("pending_rows")
    )


def crawl_queue(catalog: DataFrame) -> DataFrame:
    """Return the pending pages, flagging previously crawled products with `crawled_before`."""
    crawled = catalog.where("is_crawl").select("product_id", "is_crawl").distinct()
    queue = lookup_join(pending_pages(catalog), crawled, ["product_id"])
    return queue.withColumn("crawled_before", F.isnotnull("is_crawl")).drop("is_crawl")


def pages_missing_names(catalog: DataFrame) -> DataFrame:
    """Return the distinct pages of crawled products that have no name. Empty URLs become null."""
    unnamed_ids = (
        product_dim(catalog)
        .where("is_crawl AND product_name IS NULL")
        .select("product_id")
    )
    pages = catalog.select(
        "product_id", empty_to_null("current_url").alias("current_url")
    ).distinct()
    return lookup_join(pages, unnamed_ids, ["product_id"], "left_semi")


def products_missing_names(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return viewed products that have no name in `product_dim`, with their `views` and most viewed page.

    The catalog stores the URL of a product's latest mention, which is often the cart page and shows no name.
    URLs are compared without their query string and fragment, and ties resolve to the maximum URL.
    """
    page_url = F.substring_index(F.substring_index("current_url", "#", 1), "?", 1)
    named_ids = products.where("product_name IS NOT NULL").select("product_id")
    most_viewed_url = F.max_by(
        "page_url", F.when(F.isnotnull("page_url"), F.struct("events", "page_url"))
    )
    return (
        count_events(
            events.where(is_view()).withColumn("page_url", page_url),
            "product_id",
            "page_url",
        )
        .groupBy("product_id")
        .agg(F.sum("events").alias("views"), most_viewed_url.alias("page_url"))
        .join(named_ids, "product_id", "left_anti")
    )


def merge_names(
    catalog: DataFrame, results: DataFrame, *, only_changed: bool = False
) -> DataFrame:
    """Mark catalog rows that match a crawl result as crawled, and set their name to the maximum name found.

    No rows are inserted or deleted. With `only_changed`, unmatched rows are omitted from the output.
    """
    crawled_names = (
        results.where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(F.max("product_name").alias("_name"), F.lit(True).alias("_found"))
    )
    updates = {
        "is_crawl": F.coalesce("_found", "is_crawl"),
        "product_name": F.expr("if(_found, _name, product_name)"),
    }
    joined = lookup_join(
        catalog, crawled_names, ["product_id"], "inner" if only_changed else "left"
    )
    return joined.withColumns(updates).drop("_name", "_found")
