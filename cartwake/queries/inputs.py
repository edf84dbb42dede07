"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators.catalog import product_dim
from cartwake.operators.events import prepare_events
from cartwake.operators.geo import RangeIndex
from cartwake.operators.orders import cart_lines, latest_orders, order_lines
from cartwake.plans import silver
from cartwake.plans.agent_rules import load_active_rules
from cartwake.plans.locate import active_edition_path, read_range_index
from cartwake.sources.datasets import get_input_path, read_input, ensure_parallelism
from cartwake.sources.lake import Lake
from cartwake.sources.topic import stream_archive


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_input(spark, data_dir, "topic_messages"))


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_archive(spark, get_input_path(data_dir, "topic_messages"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_events(read_input(spark, data_dir, "bronze_events"))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_lines(events(spark, data_dir))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_dim(read_input(spark, data_dir, "product_catalog"))


def places(spark: SparkSession, data_dir: str) -> RangeIndex:
    return read_range_index(spark, active_edition_path(Lake(spark, data_dir)))


def enrichment(spark: SparkSession, data_dir: str) -> silver.Shape:
    lake = Lake(spark, data_dir)
    catalog = read_input(spark, data_dir, "product_catalog")
    return silver.enrichment(
        catalog, active_edition_path(lake), load_active_rules(lake)
    )


def located_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cart_lines(
        places(spark, data_dir).locate(latest_orders(events(spark, data_dir)))
    )
