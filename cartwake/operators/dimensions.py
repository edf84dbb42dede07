"""Derive dimensions from events and use them for event enrichment."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cartwake.operators.agents import (
    FLAG_COLUMNS,
    Override,
    parse_user_agents,
    with_agent_attributes,
)
from cartwake.operators.events import count_events
from cartwake.operators.geo import RangeIndex
from cartwake.operators.joins import Dimension, with_lookups
from cartwake.session import materialize


def distinct_agents(events: DataFrame) -> DataFrame:
    """Return the distinct `user_agent` values, including null and the empty string."""
    return events.select("user_agent").distinct()


def user_agent_dim(events: DataFrame, overrides: Sequence[Override] = ()) -> DataFrame:
    """Return one row per user agent, with its attributes and its number of distinct `events`."""
    records = parse_user_agents(
        count_events(events, "user_agent"), "events", overrides=overrides
    )
    return records.select(*records.columns[1:], "events")


def classify_agents(events: DataFrame, overrides: Sequence[Override] = ()) -> DataFrame:
    """Return each distinct non-null `user_agent` with its attributes."""
    return with_agent_attributes(distinct_agents(events).dropna(), overrides)


def agent_lookup(events: DataFrame, overrides: Sequence[Override] = ()) -> Dimension:
    """Build an attribute lookup keyed by `user_agent`, materialized so that each agent is classified only once."""
    return Dimension.measured(
        materialize(classify_agents(events, overrides)), "user_agent"
    )


def attach_agents(
    events: DataFrame, agents: Dimension, keyed: DataFrame | None = None
) -> DataFrame:
    """Join the attributes from an `agent_lookup`. Unmatched rows get false flags and the device class `other`."""
    return agents.attach(events, keyed=keyed).fillna(
        {**dict.fromkeys(FLAG_COLUMNS, False), "device_class": "other"}
    )


def attach_lookups(
    events: DataFrame,
    product_names: Dimension,
    geo_index: RangeIndex,
    agents: Dimension,
) -> DataFrame:
    """Add the location, the attributes from an `agent_lookup` and the product name."""

    def apply_lookups(df: DataFrame) -> DataFrame:
        return product_names.attach(
            attach_agents(geo_index.locate(df), agents, keyed=events), keyed=events
        )

    # Keep `event_day` visible to the optimizer so that rows already sorted by day are not sorted again on write.
    return with_lookups(
        events,
        ("ip", "user_agent", "product_id", *{"event_day"} & {*events.columns}),
        apply_lookups,
    )


def enrich_events(
    events: DataFrame,
    product_names: Dimension,
    geo_index: RangeIndex,
    overrides: Sequence[Override] = (),
    repartition: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add the location, user agent attributes and product name without dropping or duplicating rows.

    Distinct user agents, and the hot keys of any lookup too large to broadcast, come from single-column scans.
    `repartition` sets the output partitioning. If all lookups are broadcast, it runs first to shuffle narrower
    rows. Otherwise it runs last, because a shuffle join would undo it.
    """
    agents = agent_lookup(events, overrides)
    if repartition and all(
        lookup.is_broadcast for lookup in (product_names, geo_index.entries, agents)
    ):
        return attach_lookups(repartition(events), product_names, geo_index, agents)
    enriched = attach_lookups(events, product_names, geo_index, agents)
    return repartition(enriched) if repartition else enriched
