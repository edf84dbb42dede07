"""Incrementally refresh a lake. Every step checkpoints its progress, so an interrupted refresh is safe to rerun."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from cartwake.plans import customers, silver
from cartwake.plans.agent_rules import load_active_rules
from cartwake.plans.crawl import backfill_catalog
from cartwake.plans.daily_revenue import DailyRevenue
from cartwake.plans.export import export_staging
from cartwake.plans.gold import publish_gold_from_silver
from cartwake.plans.locate import active_edition_path
from cartwake.session import run_concurrently
from cartwake.sources.datasets import read_input
from cartwake.sources.lake import Lake
from cartwake.sources.site import Site
from cartwake.streaming.ingest import CATALOG, start_ingestion


class RefreshCounts(NamedTuple):
    """Row counts for a refresh: `events` added to Silver, `customers` changed and daily `revenue` rows changed."""

    events: int
    customers: int
    revenue: int


def process_new_exports(lake: Lake) -> RefreshCounts:
    """Update Silver, the customer table and daily revenue from new Bronze exports."""

    def update_silver_and_customers() -> tuple[int, int]:
        catalog = read_input(lake.spark, lake.root, CATALOG)
        inserted_count = silver.merge_new_exports(
            lake,
            silver.enrichment(
                catalog, active_edition_path(lake), load_active_rules(lake)
            ),
        )
        return inserted_count, customers.update_from_new_exports(lake)

    revenue = DailyRevenue(lake["order_ledger"], lake["revenue_daily"])
    counts, revenue_row_count = run_concurrently(
        lake.spark,
        update_silver_and_customers,
        lambda: revenue.apply_new_exports(lake[silver.BRONZE]),
    )
    return RefreshCounts(*counts, revenue_row_count)


def refresh_lake(messages: DataFrame, lake: Lake, site: Site) -> RefreshCounts:
    """Ingest the topic, export it to Bronze, crawl the pending products, and then update Silver and Gold.

    Events are geolocated using the lake's active IP ranges.
    """
    start_ingestion(messages, lake).awaitTermination()
    run_concurrently(
        lake.spark,
        lambda: export_staging(lake),
        lambda: backfill_catalog(
            lake.spark, lake.path(CATALOG), lake.path("crawl_results"), site
        ),
    )
    counts = process_new_exports(lake)
    if lake[silver.SILVER].exists():
        publish_gold_from_silver(lake)
    return counts
