"""Read input tables with explicit schemas.

A *data directory* stores each input either as Parquet named `<table>.parquet` or as a `Table` named `<table>`.
A lake root is therefore also a valid data directory, so every query can run on ingested data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwake import schemas
from cartwake.sources.table import Narrowing, Table

INPUT_SCHEMAS = {
    "topic_messages": schemas.MESSAGES,
    "bronze_events": schemas.BRONZE,
    "staged_events": schemas.STAGED,
    "product_catalog": schemas.CATALOG,
    "crawl_results": schemas.CRAWL_RESULTS,
    "page_responses": schemas.PAGE_RESPONSES,
    "ip_list": schemas.NUMBERED_LINES,
    "ip_ranges": schemas.IP_RANGES,
    "ip_range_lines": schemas.NUMBERED_LINES,
}

# Locations with this prefix refer to Spark catalog tables, such as warehouse tables.
CATALOG_PREFIX = "table:"


def get_input_path(data_dir: str, name: str) -> str:
    """Return the plain Parquet path for an input in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def resolve_input_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the input's `Table` path if the table exists, otherwise its plain Parquet path."""
    table = Table(spark, f"{data_dir}/{name}")
    return table.path if table.exists() else get_input_path(data_dir, name)


def read_input(
    spark: SparkSession, data_dir: str, name: str, narrow: Narrowing | None = None
) -> DataFrame:
    """Read an input listed in `INPUT_SCHEMAS` from `data_dir`, optionally filtered by `narrow` as in `Table.read`."""
    return _read_table_or_parquet(
        Table(spark, f"{data_dir}/{name}"),
        get_input_path(data_dir, name),
        INPUT_SCHEMAS[name],
        narrow,
    )


def read_location(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read the columns in `schema` from a `Table`, an external Parquet dataset or a Spark catalog table."""
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX)).to(schema)
    return _read_table_or_parquet(Table(spark, location), location, schema)


def _read_table_or_parquet(
    table: Table, path: str, schema: StructType, narrow: Narrowing | None = None
) -> DataFrame:
    if table.exists():
        return table.read(narrow=narrow).to(schema)
    df = table.spark.read.schema(schema).parquet(path)
    return narrow(df) if narrow else df


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if at least half would be idle. Use before expensive parsing.

    Text compresses so well that a single input split can take minutes to process. Large scans are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
