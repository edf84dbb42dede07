"""Incrementally deliver a lake table to an external table for downstream consumers.

Progress is derived from the target itself, so there is no separate checkpoint to keep in sync, and an
interrupted delivery is completed by the next run.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cartwake.operators.events import exclude_existing_events
from cartwake.plans.checks import ReconciliationError
from cartwake.schemas import MESSAGE_KEY

log = logging.getLogger(__name__)

# Candidate unique keys for incrementally loaded tables. A product is delivered again once it has been crawled.
ROW_KEYS = (("event_id",), MESSAGE_KEY, ("product_id", "is_crawl"))

# Tasks commit directly to the target. Otherwise a rerun would also commit files left by an interrupted run.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


@dataclass(frozen=True)
class Target:
    """A delivery destination: a directory at `path`, a Spark catalog `table`, or a data source configured by `options`."""

    path: str | None = None
    table: str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, rows: DataFrame, mode: str) -> None:
        writer = rows.write.format(self.file_format).options(**self.options).mode(mode)
        if self.table:
            writer.saveAsTable(self.table)
        else:
            writer.options(**(_COMMITTER_V2_OPTIONS if self.path else {})).save(
                self.path
            )

    def read_or_create(self, template: DataFrame) -> DataFrame:
        """Read the target, first creating it with the schema of `template` if it does not exist."""
        self.write(template.limit(0), "ignore")
        reader = template.sparkSession.read
        if self.table:
            return reader.table(self.table)
        reader = reader.schema(template.schema) if self.path else reader
        return reader.format(self.file_format).options(**self.options).load(self.path)


def deliver(rows: DataFrame, target: Target) -> int:
    """Append the `rows` missing from the target and return their count. Existing rows are never modified.

    Rows with one of the `ROW_KEYS` are matched on that key and tagged with a `delivery_no`, starting at 1.
    Other rows are compared on all columns. In that case a restated row raises `ReconciliationError`, because
    appending it would double-count it.
    """
    if key := next(
        (list(key) for key in ROW_KEYS if set(key) <= set(rows.columns)), None
    ):
        delivered = target.read_or_create(rows.withColumn("delivery_no", F.lit(0)))
        (delivery_no,) = delivered.selectExpr(
            "coalesce(max(delivery_no), 0) + 1"
        ).first()
        missing = (
            exclude_existing_events(rows, delivered)
            if key == ["event_id"]
            else rows.join(delivered, key, "left_anti")
        )
        missing = missing.select(*rows.columns, F.lit(delivery_no).alias("delivery_no"))
    else:
        delivered = target.read_or_create(rows)
        if not delivered.exceptAll(rows).isEmpty():
            raise ReconciliationError(
                "rows delivered earlier have been restated since; deliver to a new target"
            )
        missing = rows.exceptAll(delivered)

    write_metrics = Observation()
    target.write(missing.observe(write_metrics, F.count("*").alias("rows")), "append")
    log.info("delivered %d rows", write_metrics.get["rows"])
    return write_metrics.get["rows"]
