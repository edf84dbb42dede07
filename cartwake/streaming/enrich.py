"""Enrich streaming events and write them to the live Silver table."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwake.operators.catalog import product_names, products_among
from cartwake.operators.daily_files import repartition_by_day
from cartwake.operators.dimensions import attach_lookups, classify_agents
from cartwake.operators.events import has_valid_timestamp, prepare_events
from cartwake.operators.joins import Dimension
from cartwake.operators.messages import parse_events, quarantine_records
from cartwake.plans.agent_rules import load_active_rules
from cartwake.plans.locate import active_edition_path, read_range_index
from cartwake.schemas import EVENT_FIELDS
from cartwake.session import cached, run_concurrently
from cartwake.sources.datasets import read_input, ensure_parallelism
from cartwake.sources.lake import Lake
from cartwake.sources.table import SourceOffset
from cartwake.streaming.runner import start_batches

log = logging.getLogger(__name__)

ENRICHED_FIELDS = ("time_stamp", "product_id", "user_agent", "ip")


def start_enrichment(
    messages: DataFrame,
    lake: Lake,
    interval: str | None = None,
    *,
    lookups: str | None = None,
    fields: tuple[str, ...] = EVENT_FIELDS,
) -> StreamingQuery:
    """Append messages with a valid timestamp to the live Silver table, and quarantine the rest.

    The catalog and IP ranges come from the `lookups` data folder, which defaults to the lake. Products are looked
    up per batch, so names appear as soon as they are crawled. IP ranges and user-agent rules are loaded once at
    startup. The table keeps the given event `fields` in addition to `ENRICHED_FIELDS`.
    """
    spark, lookups, parallelism = (
        lake.spark,
        lookups or lake.root,
        lake.spark.sparkContext.defaultParallelism,
    )
    geo_index = read_range_index(
        spark, active_edition_path(Lake(spark, lookups))
    ).materialized()
    overrides = load_active_rules(lake)
    silver = lake["live_silver_events"]
    quarantine = lake["live_quarantined_messages"]
    selected_fields = [
        name for name in EVENT_FIELDS if name in (*ENRICHED_FIELDS, *fields)
    ]

    def process_batch(batch: DataFrame, offset: SourceOffset) -> None:
        parsed = parse_events(ensure_parallelism(batch), selected_fields).withColumn(
            "payload", F.when(~has_valid_timestamp(), F.col("payload"))
        )

        def write_silver() -> int:
            events = prepare_events(parsed.drop("payload"))
            batch_catalog = read_input(
                spark, lookups, "product_catalog", partial(products_among, batch=events)
            )
            with (
                cached(batch_catalog.select("product_id", "product_name")) as products,
                cached(
                    classify_agents(events, overrides).coalesce(parallelism)
                ) as classified_agents,
            ):
                product_dim = product_names(products)
                agent_dim = Dimension.measured(classified_agents, "user_agent")
                return silver.append(
                    repartition_by_day(
                        attach_lookups(events, product_dim, geo_index, agent_dim)
                    ),
                    offset,
                )

        def write_quarantine() -> int:
            return quarantine.append(
                quarantine_records(parsed.where(~has_valid_timestamp())), offset
            )

        with cached(parsed):
            enriched_count, quarantined_count = run_concurrently(
                spark, write_silver, write_quarantine
            )
        log.info(
            "batch %d enriched %d events, quarantined %d",
            offset.position,
            enriched_count,
            quarantined_count,
        )
        silver.compact()
        quarantine.compact()

    return start_batches(messages, process_batch, lake, "enrichment", interval)
