"""Roll out a new IP range edition or new user-agent rules, and backfill the lake's existing events.

A rollout writes the new lookup first and then recomputes the derived data, so it is safe to rerun after an
interruption. Streams load their lookups at startup: stop them before a rollout and restart them afterward.
"""

import logging

from pyspark.sql import DataFrame

from cartwake.operators.agents import ATTRIBUTES, parse_user_agents
from cartwake.operators.daily_files import repartition_by_day
from cartwake.operators.dimensions import agent_lookup, attach_agents
from cartwake.operators.geo import LOCATION_COLUMNS
from cartwake.plans.agent_rules import store_rules
from cartwake.plans.gold import publish_gold_from_silver
from cartwake.plans.locate import (
    active_edition_path,
    load_range_lines,
    read_range_index,
)
from cartwake.plans.silver import SILVER, Shape
from cartwake.schemas import MESSAGE_KEY
from cartwake.sources.lake import Lake

log = logging.getLogger(__name__)


def _rewrite_silver(lake: Lake, transform: Shape) -> None:
    """Rewrite Silver, if it exists, by applying `transform`. Also republish Gold if the lake has a product catalog."""
    if not lake[SILVER].exists():
        return
    existing = lake[SILVER].read()
    log.info(
        "restated %d events of Silver",
        lake[SILVER].replace(
            repartition_by_day(transform(existing).select(existing.columns))
        ),
    )
    if lake["product_catalog"].exists():
        publish_gold_from_silver(lake)


def roll_out_edition(
    range_lines: DataFrame, lake: Lake, *, dual_stack: bool = True
) -> DataFrame:
    """Run `load_range_lines` and geolocate all stored events again, clearing the location of IPs that no longer match."""
    parsed_ranges = load_range_lines(range_lines, lake, dual_stack=dual_stack)
    _rewrite_silver(
        lake,
        lambda events: read_range_index(lake.spark, active_edition_path(lake)).locate(
            events.drop(*LOCATION_COLUMNS)
        ),
    )
    return parsed_ranges


def roll_out_agent_rules(rule_text: str, lake: Lake) -> int:
    """Store the rules, reclassify user agents in Silver and the user-agent table, and return the rule count."""
    overrides = store_rules(rule_text, lake)

    def reclassify_agents(events: DataFrame) -> DataFrame:
        return attach_agents(
            events.drop("user_agent_id", *ATTRIBUTES, "device_class"),
            agent_lookup(events, overrides),
        )

    _rewrite_silver(lake, reclassify_agents)
    if (table := lake["user_agents"]).exists():
        messages = table.read().withColumnRenamed("user_agent_raw", "user_agent")
        table.replace(parse_user_agents(messages, *MESSAGE_KEY, overrides=overrides))
    return len(overrides)
