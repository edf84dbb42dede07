"""Extract product names from a site's HTTP responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions.pages import product_name
from cartwake.operators.joins import lookup_join
from cartwake.sources.site import NON_RETRYABLE_STATUSES, HTTP_OK, MAX_ATTEMPTS, Site


def extract_product_names(responses: DataFrame) -> DataFrame:
    """Extract the product name from each successful response."""
    ok_responses = responses.where(F.col("status") == HTTP_OK)
    return ok_responses.select(
        "url", "attempt", product_name(F.col("html")).alias("product_name")
    )


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Return the number of `tries`, the `fetch_status` and a non-null `product_name` for each URL.

    The first attempt with a non-retryable status determines the outcome: `named` or `no_name` for a
    successful response, `refused` for a denied or missing page, and `failed` if retries were exhausted.
    Names are extracted before the aggregation to avoid shuffling page bodies.
    """
    attempt = F.col("attempt")
    status = F.col("status")
    is_final = attempt.between(1, MAX_ATTEMPTS) & status.isin(*NON_RETRYABLE_STATUSES)
    name = product_name(F.when(is_final & (status == HTTP_OK), F.col("html")))
    outcome = F.when(
        is_final, F.struct(attempt, (status == HTTP_OK).alias("found"), "name")
    )
    return (
        responses.select("url", attempt, status, name.alias("name"))
        .groupBy("url")
        .agg(F.min(outcome).alias("ending"))
        .select(
            "url",
            F.coalesce("ending.attempt", F.lit(MAX_ATTEMPTS))
            .cast("int")
            .alias("tries"),
            F.when(F.isnull("ending"), "failed")
            .when(~F.col("ending.found"), "refused")
            .when(F.col("ending.name") == "", "no_name")
            .otherwise("named")
            .alias("fetch_status"),
            F.coalesce("ending.name", F.lit("")).alias("product_name"),
        )
    )


def crawl_product_names(pages: DataFrame, site: Site) -> DataFrame:
    """Crawl the distinct `pages` and return each product's `urls_tried` and maximum name (empty if none is found).

    URLs shared by several products, such as the cart page, are fetched only once.
    """
    pages = pages.select("product_id", F.col("current_url").alias("url"))
    outcomes = fetch_outcomes(site.responses(pages.select("url").dropna().distinct()))
    return (
        lookup_join(pages, outcomes.select("url", "product_name"), ["url"])
        .groupBy("product_id")
        .agg(
            F.count("url").alias("urls_tried"),
            F.coalesce(F.max("product_name"), F.lit("")).alias("product_name"),
        )
    )
