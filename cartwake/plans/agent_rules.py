"""A lake's active override rules for rare user agents, read by every job that classifies user agents."""

from pyspark.sql import functions as F

from cartwake.operators.agents import Override, parse_overrides
from cartwake.sources.lake import Lake

_RULES_TABLE = "agent_rules"


def store_rules(rule_text: str, lake: Lake) -> list[Override]:
    """Validate a rule file's contents, overwrite any stored version, and return the parsed rules."""
    overrides = parse_overrides(rule_text)
    lake[_RULES_TABLE].replace(
        lake.spark.range(0, 1, numPartitions=1).select(F.lit(rule_text).alias("text"))
    )
    return overrides


def load_active_rules(lake: Lake) -> list[Override]:
    """Return the stored rules, or an empty list if none have been stored."""
    return (
        parse_overrides(lake[_RULES_TABLE].read().first().text)
        if lake[_RULES_TABLE].exists()
        else []
    )
