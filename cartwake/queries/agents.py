"""User-agent parsing and classification queries."""

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators import agents, dimensions
from cartwake.operators.agent_rules import classify_agents
from cartwake.plans.summaries import store_user_agent_dim
from cartwake.queries.shared_sql import USER_AGENT_COLUMNS, user_agent_attributes_sql
from cartwake.sources.datasets import read_input
from cartwake.sources.lake import Lake

_AGENTS = user_agent_attributes_sql(
    "(SELECT user_agent, count(DISTINCT event_id) AS events FROM bronze_events GROUP BY user_agent)"
)


def _distinct_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.distinct_agents(read_input(spark, data_dir, "bronze_events"))


def _agents_with_attributes(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    return agents.with_agent_attributes(_distinct_agents(spark, data_dir)).select(
        "user_agent", *attributes
    )


def ua_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the browser or crawler family and version from each user agent."""
    return _agents_with_attributes(spark, data_dir, *agents.BROWSER_COLUMNS)


UA_BROWSER_SQL = f"SELECT user_agent, browser_family, browser_version FROM ({_AGENTS})"


def ua_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the operating system family and version from each user agent."""
    return _agents_with_attributes(spark, data_dir, *agents.OS_COLUMNS)


UA_OS_SQL = f"SELECT user_agent, os_family, os_version FROM ({_AGENTS})"


def ua_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the device family, brand and model from each user agent."""
    return _agents_with_attributes(spark, data_dir, *agents.DEVICE_COLUMNS)


UA_DEVICE_SQL = (
    f"SELECT user_agent, device_family, device_brand, device_model FROM ({_AGENTS})"
)


def ua_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mobile, tablet, touch, desktop and bot flags and the device class for each user agent."""
    return _agents_with_attributes(
        spark, data_dir, *agents.FLAG_COLUMNS, "device_class"
    )


UA_FLAGS_SQL = f"""
SELECT user_agent, is_mobile, is_tablet, is_touch_capable, is_pc, is_bot, device_class FROM ({_AGENTS})"""


def user_agent_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user-agent dimension, which has one row per user agent so joins to events do not fan out."""
    return store_user_agent_dim(
        read_input(spark, data_dir, "bronze_events"), Lake.scratch(spark)
    )


USER_AGENT_DIM_SQL = (
    f"SELECT {USER_AGENT_COLUMNS}, events FROM ({_AGENTS}) WHERE user_agent <> ''"
)


def ua_long_tail_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify non-empty user agents with the full rule set, covering rare browsers, webviews, OSes and devices."""
    non_empty_agents = _distinct_agents(spark, data_dir).where("user_agent <> ''")
    # Repartition because the input is small but CPU-intensive to parse, so Spark would schedule too few tasks.
    return classify_agents(
        non_empty_agents.repartition(spark.sparkContext.defaultParallelism)
    )
