"""Backfill catalog product names by crawling the shop's pages.

Fetching is slow and has side effects outside Spark, so results are persisted before they are merged. An
interrupted job leaves the catalog unchanged, with its products still pending for the next run.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators.catalog import (
    is_pending,
    merge_names,
    pages_missing_names,
    pending_pages,
)
from cartwake.operators.crawl import crawl_product_names
from cartwake.session import materialize
from cartwake.sources.site import LiveSite, Site
from cartwake.sources.table import Table

log = logging.getLogger(__name__)

PRODUCTS_PER_CRAWL = 500


def crawl_pending(
    catalog: DataFrame,
    site: Site,
    results_table: Table,
    max_products: int | None = PRODUCTS_PER_CRAWL,
) -> int:
    """Crawl up to `max_products` pending products (all if None), lowest IDs first, and overwrite `results_table`.

    Failed products are marked as crawled with an empty name. Returns the number of products crawled;
    0 means nothing was written.
    """
    if catalog.where(is_pending()).isEmpty():
        return 0
    names = crawl_product_names(pending_pages(catalog, max_products), site)
    crawled_count = results_table.replace(
        names.selectExpr("product_id", "product_name", "true AS is_crawl")
    )
    log.info("crawled %d products", crawled_count)
    return crawled_count


def merge_results(catalog: Table, results: DataFrame) -> None:
    """Update the catalog table with crawl results. No rows are inserted or deleted."""
    if results.isEmpty():
        return
    if catalog.has_key():
        catalog.upsert(merge_names(catalog.read(), results, only_changed=True))
        catalog.compact()
    else:
        catalog.replace(merge_names(catalog.read(), results))


def backfill_catalog(
    spark: SparkSession,
    catalog_path: str,
    results_path: str,
    site: Site,
    products_per_merge: int | None = None,
) -> int:
    """Crawl and merge until nothing is pending, and return the number of products crawled.

    Progress is saved after each batch of `products_per_merge` products. The default is `PRODUCTS_PER_CRAWL`
    for a live site and a single batch for a recorded site.
    """
    if products_per_merge is None and isinstance(site, LiveSite):
        products_per_merge = PRODUCTS_PER_CRAWL
    catalog = Table(spark, catalog_path)
    results_table = Table(spark, results_path)
    total = 0
    while crawled_count := crawl_pending(
        catalog.read(), site, results_table, products_per_merge
    ):
        merge_results(catalog, results_table.read())
        total += crawled_count
    return total


def retry_nameless(catalog: Table, site: Site) -> DataFrame:
    """Retry crawled products with missing names, merge only the recovered names, and return a report of all retries."""
    names = materialize(crawl_product_names(pages_missing_names(catalog.read()), site))
    report = names.selectExpr(
        "product_id",
        "urls_tried",
        "nullif(product_name, '') AS product_name",
        "product_name <> '' AS recovered",
    )
    merge_results(catalog, report.where("recovered"))
    return report
