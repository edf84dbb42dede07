"""Ingest the topic into staging, the product catalog and the user-agent table in a single pass.

Each output commits a batch together with its source offset. If the job stops between two outputs, the
replayed batch is written only to those that have not committed it.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwake.operators.agents import Override, parse_user_agents
from cartwake.operators.catalog import (
    MENTION_FIELDS,
    catalog_upserts,
    latest_mentions,
    products_among,
    to_tracked_catalog,
)
from cartwake.operators.events import exclude_existing_events
from cartwake.operators.messages import parse_and_clean_messages, staged_events
from cartwake.plans.agent_rules import load_active_rules
from cartwake.schemas import BRONZE, MESSAGE_KEY, TRACKED_CATALOG
from cartwake.session import cached, run_concurrently
from cartwake.sources.datasets import ensure_parallelism
from cartwake.sources.lake import Lake
from cartwake.sources.table import SourceOffset, Table
from cartwake.streaming.dedup import deduplicate_messages
from cartwake.streaming.runner import start_batches

log = logging.getLogger(__name__)

STAGING, CATALOG, USER_AGENTS = OUTPUTS = (
    "staged_events",
    "product_catalog",
    "user_agents",
)

# Source name under which the staging table records the maximum id of the events that seeded the lake.
_SEEDED_IDS = "seeded_ids"

# The event fields that each derived output reads.
_FIELDS = {CATALOG: MENTION_FIELDS, USER_AGENTS: ("user_agent",)}


def _build_staged_events(
    messages: DataFrame, batch_id: int | None, staging_table: Table
) -> DataFrame:
    """Build staging rows. In a seeded lake, cast them to the Bronze types and shift their ids above the seeded ids."""
    staged = staged_events(messages).withColumn(
        "batch_id", F.lit(batch_id).cast("bigint")
    )
    if first_free_id := staging_table.position(_SEEDED_IDS) + 1:
        bronze_casts = {
            field.name: F.col(field.name).cast(field.dataType) for field in BRONZE
        }
        return staged.withColumns(
            bronze_casts | {"event_id": F.col("event_id") + first_free_id}
        )
    return staged


def _discover_products(catalog: Table, events: DataFrame, mark: SourceOffset) -> int:
    catalog.compact()
    with cached(latest_mentions(events)) as mentions:
        existing_products = catalog.read(narrow=partial(products_among, batch=mentions))
        return catalog.upsert(catalog_upserts(existing_products, mentions), mark)


def _append_user_agents(
    user_agents: Table,
    events: DataFrame,
    mark: SourceOffset,
    overrides: Sequence[Override],
) -> int:
    user_agents.compact()
    return user_agents.append(
        parse_user_agents(events, *MESSAGE_KEY, overrides=overrides), mark
    )


def seed_events(bronze: DataFrame, staged: DataFrame, lake: Lake) -> None:
    """Seed the Bronze and staging tables from existing events. If an id is in both, the Bronze row takes precedence."""
    if lake[STAGING].exists():
        raise FileExistsError(f"the lake at {lake.root} has events already")
    lake["bronze_events"].replace(bronze)
    event_ids = bronze.select("event_id").union(staged.select("event_id"))
    (max_event_id,) = event_ids.selectExpr("greatest(max(event_id), 0)").first()
    lake[STAGING].append(
        exclude_existing_events(staged, bronze), SourceOffset(_SEEDED_IDS, max_event_id)
    )


def seed_catalog(catalog: DataFrame, lake: Lake) -> int:
    """Seed the lake's catalog from an existing catalog and return the product count."""
    if lake[CATALOG].exists():
        raise FileExistsError(f"the lake at {lake.root} has a catalog already")
    return lake[CATALOG].replace(to_tracked_catalog(catalog))


def create_outputs(
    messages: DataFrame, lake: Lake, outputs: Sequence[str] = OUTPUTS
) -> None:
    """Create any missing `outputs` as empty tables, so that other jobs can read them before the first batch."""
    schema_factories = {
        STAGING: lambda: _build_staged_events(messages, None, lake[STAGING]).schema,
        CATALOG: lambda: TRACKED_CATALOG,
        USER_AGENTS: lambda: parse_user_agents(
            parse_and_clean_messages(messages, _FIELDS[USER_AGENTS]), *MESSAGE_KEY
        ).schema,
    }
    for name in outputs:
        if not lake[name].exists():
            lake[name].create(schema_factories[name]())


def ingest_batch(
    messages: DataFrame,
    mark: SourceOffset,
    lake: Lake,
    outputs: Sequence[str] = OUTPUTS,
    overrides: Sequence[Override] = (),
) -> dict[str, int]:
    """Write one batch of messages to the `outputs` and return the number of rows written to each.

    The batch is parsed once, into the staging files. The other outputs read only the columns they need from
    those files. Staging commits last, so any batch present in staging is complete in all outputs.
    """
    row_counts = dict.fromkeys(outputs, 0)
    derived_outputs = [name for name in outputs if name != STAGING]
    writers = {
        CATALOG: _discover_products,
        USER_AGENTS: partial(_append_user_agents, overrides=overrides),
    }

    def write_derived_outputs(events: DataFrame) -> None:
        counts = run_concurrently(
            lake.spark,
            *(
                partial(writers[name], lake[name], events, mark)
                for name in derived_outputs
            ),
        )
        row_counts.update(zip(derived_outputs, counts, strict=True))

    if STAGING in outputs:
        staged = _build_staged_events(
            ensure_parallelism(messages), mark.position, lake[STAGING]
        )
        row_counts[STAGING] = lake[STAGING].append(
            staged, mark, lambda pending: write_derived_outputs(pending.read())
        )
    else:
        write_derived_outputs(
            parse_and_clean_messages(
                ensure_parallelism(messages),
                [field for name in derived_outputs for field in _FIELDS[name]],
            )
        )
    log.info(
        "batch %d wrote %s",
        mark.position,
        ", ".join(f"{count} rows to {name}" for name, count in row_counts.items()),
    )
    return row_counts


def start_ingestion(
    messages: DataFrame,
    lake: Lake,
    interval: str | None = None,
    outputs: Sequence[str] = OUTPUTS,
    *,
    deduplicate: bool = False,
) -> StreamingQuery:
    """Stream the topic into the lake's `outputs`, with exactly-once semantics for each output.

    User agents are classified by the rules active at startup. With `deduplicate`, only the first occurrence of each
    payload is ingested, and staged with its `payload_sha256`. That setting cannot change once a checkpoint exists.
    """
    if not outputs or not set(outputs) <= set(OUTPUTS):
        raise ValueError(f"the outputs must be among {', '.join(OUTPUTS)}")
    messages = deduplicate_messages(messages) if deduplicate else messages
    create_outputs(messages, lake, outputs)
    ingest = partial(
        ingest_batch, lake=lake, outputs=outputs, overrides=load_active_rules(lake)
    )

    # Force evaluation: Spark commits state only when a batch is computed, which a no-op replay would skip.
    def ingest_deduplicated(batch: DataFrame, mark: SourceOffset) -> None:
        with cached(batch):
            log.info("batch %d has %d new payloads", mark.position, batch.count())
            ingest(batch, mark)

    return start_batches(
        messages,
        ingest_deduplicated if deduplicate else ingest,
        lake,
        "ingestion",
        interval,
    )


def summarize_ingestion(lake: Lake) -> DataFrame:
    """Summarize the three outputs by topic partition. Each product counts in the partition of its latest mention."""
    staging_stats = (
        lake[STAGING]
        .read()
        .groupBy("msg_partition")
        .agg(
            F.count("*").alias("staged_rows"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count_if(F.col("parse_status") == "malformed").alias("malformed_rows"),
        )
    )
    agent_counts = (
        lake[USER_AGENTS]
        .read()
        .groupBy("msg_partition")
        .agg(F.count("*").alias("agent_rows"))
    )
    product_counts = (
        lake[CATALOG]
        .read()
        .groupBy("last_mention.msg_partition")
        .agg(F.count("*").alias("products"))
    )
    return (
        staging_stats.join(agent_counts, "msg_partition", "left")
        .join(product_counts, "msg_partition", "left")
        .fillna(0)
    )
