"""Publish a set of tables atomically, so that dashboards never mix data from different builds."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwake.session import run_concurrently
from cartwake.sources.files import WriteFolder, CommitLog


class Release:
    """A versioned set of Parquet tables, with one subdirectory per build. Readers see the latest published build."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._builds = CommitLog(spark, path)

    def read(self) -> dict[str, DataFrame]:
        """Return the current build's tables, keyed by name."""
        active_builds = self._builds.current()
        if not active_builds:
            raise FileNotFoundError(
                f"nothing has been published at {self._builds.folder.path}"
            )
        return self._tables(active_builds[-1], self._builds.details(active_builds[-1]))

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        check: Callable[[dict[str, DataFrame]], None],
    ) -> dict[str, DataFrame]:
        """Write, validate and publish a new build, and return its tables. Nothing is published if `check` raises."""
        build = self._builds.draft_next(replacing=True)
        build_dir = self._builds.path(build)
        run_concurrently(
            self._spark,
            *(
                partial(df.write.parquet, f"{build_dir}/{name}")
                for name, df in tables.items()
            ),
        )
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        written_tables = self._tables(build, schemas)
        check(written_tables)
        self._builds.publish(build, schemas)
        return written_tables

    def _tables(
        self, build: WriteFolder, schemas: Mapping[str, dict]
    ) -> dict[str, DataFrame]:
        return {
            name: self._spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{self._builds.path(build)}/{name}"
            )
            for name, schema in schemas.items()
        }
