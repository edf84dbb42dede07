"""Build the Silver table from Bronze and incrementally merge new events into it."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake import schemas
from cartwake.operators.agents import Override
from cartwake.operators.catalog import product_names
from cartwake.operators.daily_files import (
    EventStats,
    prune_to_event_days,
    once_by_day,
    collect_event_stats,
)
from cartwake.operators.dimensions import enrich_events
from cartwake.operators.events import (
    clean_events,
    has_valid_timestamp,
    prepare_events,
    with_typed_columns,
    exclude_existing_events,
)
from cartwake.operators.geo import RangeIndex
from cartwake.operators.joins import Dimension
from cartwake.plans.agent_rules import load_active_rules
from cartwake.plans.checks import ReconciliationError
from cartwake.plans.locate import read_range_index
from cartwake.session import run_concurrently
from cartwake.sources.datasets import read_location
from cartwake.sources.lake import Lake
from cartwake.sources.table import PendingWrite, SourceOffset, Table

log = logging.getLogger(__name__)

BRONZE = "bronze_events"
SILVER = "silver_events"
QUARANTINE = "quarantined_events"

# A DataFrame transform. When passed as Silver's `shape`, it may add columns but must project only via `select_event_columns`.
type Shape = Callable[[DataFrame], DataFrame]

# During a rebuild, this struct column preserves the original row of each event without a valid timestamp.
_UNTIMED = "_untimed"


def select_event_columns(events: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` within a `Shape` transform. They must include `event_id` and `event_day`."""
    return events.select(*columns, *{_UNTIMED}.intersection(events.columns))


def silver_rows(events: DataFrame, shape: Shape | None = None) -> DataFrame:
    """Clean, cast and deduplicate events with a valid timestamp. Only the output of `shape` is shuffled."""
    valid_events = prepare_events(events)
    return (shape(valid_events) if shape else valid_events).distinct()


def untimed_rows(events: DataFrame) -> DataFrame:
    """Return the distinct events without a valid timestamp, unmodified."""
    return events.where(~has_valid_timestamp()).distinct()


@dataclass(frozen=True)
class _Enrichment:
    """A transform that only adds columns, so it can be deferred until after the shuffle."""

    names: Dimension
    places: RangeIndex
    overrides: Sequence[Override]

    def __call__(
        self, events: DataFrame, repartition: Shape | None = None
    ) -> DataFrame:
        return enrich_events(
            events, self.names, self.places, self.overrides, repartition
        )


def enrichment(
    catalog: DataFrame, ranges_path: str, overrides: Sequence[Override] = ()
) -> Shape:
    """Build a transform that adds product names, user-agent attributes and locations from the IP ranges at `ranges_path`."""
    spark = catalog.sparkSession
    name_lookup, range_index = run_concurrently(
        spark,
        lambda: product_names(catalog),
        lambda: read_range_index(spark, ranges_path),
    )
    return _Enrichment(name_lookup, range_index, overrides)


def _transform_and_deduplicate(
    events: DataFrame, census: EventStats, shape: Shape | None
) -> DataFrame:
    """Apply `shape` to typed events and deduplicate with `once_by_day`, shuffling when the rows are narrowest."""
    deduplicate = partial(once_by_day, census=census)
    if isinstance(shape, _Enrichment):
        return shape(events, deduplicate)
    return deduplicate(shape(events) if shape else events)


def _check_row_count(table_name: str, actual: int, expected: int) -> None:
    if actual != expected:
        raise ReconciliationError(
            f"{table_name} got {actual} events, but Bronze has {expected} for it"
        )


def build_silver(
    bronze: DataFrame,
    lake: Lake,
    shape: Shape | None = None,
    offset: SourceOffset | None = None,
) -> int:
    """Overwrite Silver, partitioned by day, and the quarantine table. Return the number of events written to Silver.

    Bronze's wide columns are scanned once: events without a valid timestamp are written to the null partition, then moved
    to quarantine. Neither table changes unless the Silver and quarantine counts add up to Bronze's distinct event count.
    """
    raw_events = bronze.withColumn(
        _UNTIMED, F.when(~has_valid_timestamp(), F.struct("*"))
    )
    events = with_typed_columns(clean_events(raw_events))
    stats = collect_event_stats(bronze)

    def validate_and_quarantine(pending_write: PendingWrite) -> None:
        _check_row_count(SILVER, pending_write.rows - stats.untimed, stats.timed)
        invalid_events = (
            pending_write.read().where("event_day IS NULL").select(f"{_UNTIMED}.*")
        )
        lake[QUARANTINE].replace(
            invalid_events,
            offset,
            lambda write: _check_row_count(QUARANTINE, write.rows, stats.untimed),
        )
        pending_write.drop_unpartitioned()

    lake[SILVER].replace(
        _transform_and_deduplicate(events, stats, shape),
        offset,
        validate_and_quarantine,
    )
    log.info(
        "Silver rebuilt: %d events kept, %d quarantined", stats.timed, stats.untimed
    )
    return stats.timed


def _insert_missing_events(
    lake: Lake,
    shape: Shape | None,
    write_fn: Callable[[Table, Shape], int],
    *,
    any_day: bool = False,
) -> int:
    """Call `write_fn` for the Silver and quarantine tables, passing a transform that returns each table's missing rows."""

    def insert_into(table_name: str, transform: Shape) -> int:
        def get_new_rows(events: DataFrame) -> DataFrame:
            typed = events.to(schemas.BRONZE)
            if not lake[table_name].exists():
                return transform(typed)
            existing = lake[table_name].read()
            return transform(
                exclude_existing_events(
                    typed,
                    (
                        existing
                        if any_day or table_name != SILVER
                        else prune_to_event_days(existing, typed)
                    ),
                )
            )

        inserted_count = write_fn(lake[table_name], get_new_rows)
        lake[table_name].compact()
        return inserted_count

    inserted_count, quarantined_count = run_concurrently(
        lake.spark,
        lambda: insert_into(
            SILVER,
            lambda events: _transform_and_deduplicate(
                prepare_events(events), collect_event_stats(events), shape
            ),
        ),
        lambda: insert_into(QUARANTINE, untimed_rows),
    )
    log.info(
        "Silver merged: %d events added, %d quarantined",
        inserted_count,
        quarantined_count,
    )
    return inserted_count


def merge_into_silver(
    events: DataFrame, lake: Lake, shape: Shape | None = None, *, any_day: bool = False
) -> int:
    """Insert events missing from Silver into their day partitions and return the number inserted.

    Partitions without new events are not modified. The merge is idempotent, even after an interruption.
    Duplicates of an event share its day, so only the partitions covered by `events` are checked for existing IDs.
    Set `any_day` for events from other sources, where an existing ID may reappear with a different timestamp.
    """
    return _insert_missing_events(
        lake,
        shape,
        lambda table, get_new_rows: table.append(get_new_rows(events)),
        any_day=any_day,
    )


def merge_new_exports(lake: Lake, shape: Shape | None = None) -> int:
    """Merge the lake's unprocessed Bronze exports into Silver, as in `merge_into_silver`."""
    return _insert_missing_events(
        lake,
        shape,
        lambda table, get_new_rows: table.follow(lake[BRONZE], BRONZE, get_new_rows),
    )


def publish_silver(
    spark: SparkSession,
    bronze_path: str,
    catalog_path: str,
    ranges_path: str,
    lake_path: str,
) -> int:
    """Rebuild the enriched Silver table, with all event fields, from stored inputs.

    If `bronze_path` is the lake's own Bronze table, `merge_new_exports` resumes after the exports covered by this build.
    """
    lake = Lake(spark, lake_path)
    catalog = read_location(spark, catalog_path, schemas.CATALOG)
    transform = enrichment(catalog, ranges_path, load_active_rules(lake))
    offset = (
        SourceOffset(BRONZE, lake[BRONZE].last_write())
        if bronze_path == lake[BRONZE].path
        else None
    )
    return build_silver(
        read_location(spark, bronze_path, schemas.BRONZE), lake, transform, offset
    )
