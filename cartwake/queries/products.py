"""Product catalog and crawler queries. Recorded responses are replayed instead of calling the live site."""

from pyspark.sql import DataFrame, SparkSession

from cartwake import schemas
from cartwake.operators import catalog
from cartwake.operators.crawl import fetch_outcomes, extract_product_names
from cartwake.plans import crawl
from cartwake.plans.summaries import store_product_dim
from cartwake.queries import inputs
from cartwake.queries.shared_sql import PRODUCTS, SILVER
from cartwake.sources.datasets import read_input, ensure_parallelism
from cartwake.sources.lake import Lake
from cartwake.sources.site import RecordedSite
from cartwake.sources.table import Table


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_input(spark, data_dir, "page_responses"))


def _copy_catalog(lake: Lake, data_dir: str) -> Table:
    """Copy the catalog unchanged into a writable table, since queries never write to their data directory."""
    table = Table(lake.spark, lake.path("product_catalog"))
    table.replace(read_input(lake.spark, data_dir, "product_catalog"))
    return table


def product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the catalog compacted to one row per product, which is safe to join to events."""
    return store_product_dim(
        read_input(spark, data_dir, "product_catalog"), Lake.scratch(spark)
    )


PRODUCT_DIM_SQL = f"WITH {PRODUCTS} SELECT * FROM products"


def pending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl queue of product pages that have not been fetched yet."""
    return catalog.crawl_queue(read_input(spark, data_dir, "product_catalog"))


_PENDING = """
    SELECT product_id, current_url, count(*) AS pending_rows FROM product_catalog
    WHERE is_crawl IS NOT TRUE AND product_id IS NOT NULL AND current_url IS NOT NULL GROUP BY ALL"""

PENDING_PRODUCTS_SQL = f"""
SELECT *, EXISTS (SELECT 1 FROM product_catalog c WHERE c.product_id = p.product_id AND c.is_crawl) AS crawled_before
FROM ({_PENDING}) p"""


def pending_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next crawl batch: the pages of the 500 pending products with the lowest IDs."""
    return catalog.pending_pages(
        read_input(spark, data_dir, "product_catalog"), crawl.PRODUCTS_PER_CRAWL
    )


PENDING_BATCH_SQL = (
    f"SELECT * FROM ({_PENDING}) QUALIFY dense_rank() OVER (ORDER BY product_id) <= 500"
)


def missing_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return viewed products that have no name, each with its most viewed page as the crawl candidate."""
    return catalog.products_missing_names(
        inputs.events(spark, data_dir), inputs.products(spark, data_dir)
    )


MISSING_PRODUCT_NAMES_SQL = f"""
WITH {SILVER}, {PRODUCTS}
SELECT product_id, sum(events)::BIGINT AS views, last(page ORDER BY events, page) FILTER (page IS NOT NULL) AS page_url
FROM (SELECT product_id, regexp_extract(current_url, '^[^?#]*') AS page, count(*) AS events
      FROM silver LEFT JOIN (SELECT product_id, product_name FROM products) USING (product_id)
      WHERE product_id IS NOT NULL AND cart_products IS NULL AND product_name IS NULL GROUP BY ALL)
GROUP BY product_id"""


def product_name_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product name from each stored page."""
    return extract_product_names(_read_responses(spark, data_dir))


def page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's fetch outcome and product name under the crawler's retry policy."""
    return fetch_outcomes(_read_responses(spark, data_dir))


def crawl_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the next 500 pending products, and store the results for merging."""
    results_table = Lake.scratch(spark)["crawl_results"]
    results_table.create(schemas.CRAWL_RESULTS)
    site = RecordedSite(_read_responses(spark, data_dir))
    crawl.crawl_pending(
        read_input(spark, data_dir, "product_catalog"), site, results_table
    )
    return results_table.read()


def catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge existing crawl results into the catalog and return the updated table."""
    catalog_table = _copy_catalog(Lake.scratch(spark), data_dir)
    crawl.merge_results(catalog_table, read_input(spark, data_dir, "crawl_results"))
    return catalog_table.read()


CATALOG_MERGE_SQL = """
SELECT c.product_id, current_url, if(r.product_id IS NULL, is_crawl, true) AS is_crawl,
       if(r.product_id IS NULL, c.product_name, r.product_name) AS product_name
FROM product_catalog c
LEFT JOIN (SELECT product_id, max(product_name) AS product_name FROM crawl_results GROUP BY ALL) r
    ON r.product_id = c.product_id"""


def catalog_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl all pending products, merge their names, and return the updated catalog."""
    lake = Lake.scratch(spark)
    table = _copy_catalog(lake, data_dir)
    crawl.backfill_catalog(
        spark,
        table.path,
        lake.path("crawl_results"),
        RecordedSite(_read_responses(spark, data_dir)),
    )
    return table.read()


def catalog_retry_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recrawl products that still have no name, and report which were recovered."""
    catalog_table = _copy_catalog(Lake.scratch(spark), data_dir)
    return crawl.retry_nameless(
        catalog_table, RecordedSite(_read_responses(spark, data_dir))
    )
