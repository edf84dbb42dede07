"""Jobs that build dimension and summary tables. Each job overwrites its table, so reruns are idempotent."""

from pyspark.sql import DataFrame

from cartwake.operators.catalog import product_dim
from cartwake.operators.dimensions import user_agent_dim
from cartwake.operators.events import prepare_events
from cartwake.operators.sketches import daily_visitor_sketches
from cartwake.plans.agent_rules import load_active_rules
from cartwake.sources.lake import Lake
from cartwake.sources.table import Table


def _write_and_reload(table: Table, df: DataFrame) -> DataFrame:
    table.replace(df)
    return table.read()


def store_product_dim(catalog: DataFrame, lake: Lake) -> DataFrame:
    """Store and return the catalog with one row per product."""
    return _write_and_reload(lake["product_dim"], product_dim(catalog))


def store_user_agent_dim(bronze: DataFrame, lake: Lake) -> DataFrame:
    """Write and return the user-agent dimension, with one row per user agent."""
    return _write_and_reload(
        lake["user_agent_dim"], user_agent_dim(bronze, load_active_rules(lake))
    )


def store_visitor_sketches(bronze: DataFrame, lake: Lake) -> DataFrame:
    """Write and return daily sketches that can be merged to estimate distinct visitors over any period."""
    return _write_and_reload(
        lake["visitor_sketches"], daily_visitor_sketches(prepare_events(bronze))
    )
