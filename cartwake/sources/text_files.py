"""Text I/O for geolocation: read range files and address lists, and export geolocated addresses."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartwake.sources.files import Folder

# Standard CSV: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_EXPORT_PREFIX = "export-"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as one row per `line`. `line_no` increases within a file but is not consecutive."""
    return spark.read.text(path, lineSep="\n").selectExpr(
        "monotonically_increasing_id() AS line_no",
        r"trim(TRAILING '\r' FROM value) AS line",
    )


def export_csv(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Export `df` to a folder of CSV files with headers. Return a DataFrame over those files and the row count.

    The previous export stays in place until all rows are written. Its files are then archived in a
    `_replaced-...` subfolder, which readers of the folder skip.
    """
    spark = df.sparkSession
    observation = Observation()
    folder = Folder(spark, path)
    staging_dir = folder.make_subfolder("_draft-")
    writer = df.observe(observation, F.count("*").alias("rows")).write.options(
        **CSV_DIALECT
    )
    writer.csv(f"{folder.path}/{staging_dir}", "append", header=True)

    if previous_files := folder.names(f"{_EXPORT_PREFIX}part-*.csv"):
        archive_dir = folder.make_subfolder("_replaced-")
        for name in previous_files:
            folder.rename(name, f"{archive_dir}/{name}")
    for name in folder.names(f"{staging_dir}/part-*.csv"):
        folder.rename(f"{staging_dir}/{name}", f"{_EXPORT_PREFIX}{name}")
    folder.remove_if_own(staging_dir)

    # Use multiLine, as a field may contain a carriage return. Each file is one task's output, so none needs splitting.
    reader = spark.read.schema(df.schema).options(
        **CSV_DIALECT, multiLine=True, header=True
    )
    return (
        reader.option("pathGlobFilter", f"{_EXPORT_PREFIX}*").csv(path),
        observation.get["rows"],
    )
