"""Repartition events for a table partitioned by day, so that each day is written as a few large files."""

import math
from collections.abc import Iterable, Mapping
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions.bits import bitmap_word_agg, bitmap_word_index
from cartwake.functions.time import DAY, period_index
from cartwake.operators.events import has_valid_timestamp

MIN_TASK_ROWS = 2**14
USUAL_TASK_ROWS = 2**17
MAX_TASK_ROWS = 2**19

# Spark's default bypass merge threshold. Shuffles with more partitions sort and spill instead of writing directly.
_TASKS_WITHOUT_SPILL = 200
_NULL_DAY = -1


class EventStats(NamedTuple):
    """Event counts used to size partitions.

    `timed` and `untimed` count distinct events with and without a valid timestamp. `copies` is an upper bound on
    the duplicates of any one event. `day_rows` maps each epoch day to its row count, including duplicates,
    in descending order of count.
    """

    timed: int
    untimed: int
    copies: int
    day_rows: Mapping[int, int]


def collect_event_stats(events: DataFrame) -> EventStats:
    """Count stored events, including those with invalid timestamps, reading only the id and timestamp columns."""
    day = (
        F.when(has_valid_timestamp(), period_index("time_stamp", DAY))
        .otherwise(_NULL_DAY)
        .alias("day")
    )
    daily_stats = (
        events.groupBy(day, bitmap_word_index("event_id"))
        .agg(
            F.bit_count(bitmap_word_agg("event_id")).alias("events"),
            F.count("*").alias("rows"),
        )
        .groupBy("day")
        .agg(
            F.sum("events").alias("events"),
            F.sum("rows").alias("rows"),
            F.expr("max(rows - events) AS copies"),
        )
        .fillna(0)
        .collect()
    )
    return EventStats(
        timed=sum(row.events for row in daily_stats if row.day != _NULL_DAY),
        untimed=sum(row.events for row in daily_stats if row.day == _NULL_DAY),
        copies=max((row.copies for row in daily_stats), default=0),
        day_rows={
            row.day: row.rows
            for row in sorted(daily_stats, key=lambda row: (-row.rows, row.day))
        },
    )


def prune_to_event_days(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Filter `stored` to the days present in `events`. Partition pruning skips the files of all other days."""
    days = (
        events.where(has_valid_timestamp())
        .select(period_index("time_stamp", DAY))
        .distinct()
        .collect()
    )
    dates_sql = ", ".join(f"date_from_unix_date({day})" for (day,) in days)
    return stored.where(f"event_day IN ({dates_sql or 'NULL'})")


def repartition_by_day(events: DataFrame) -> DataFrame:
    """Rebalance events by `event_day`, splitting large days across several partitions."""
    return events.hint("rebalance", "event_day")


def _partition_position(day_rows: Mapping[int, int]) -> Column:
    """Map each event to a position in its day's range. The ranges are contiguous and sized by row count.

    Adjacent ids share a position, since events that arrived together compress well together.
    """

    def lookup_by_day(values: Iterable[int]) -> Column:
        map_entries = ",".join(
            f"{day}:{value}" for day, value in zip(day_rows, values, strict=False)
        )
        return F.str_to_map(F.lit(map_entries)).cast("map<int,bigint>")[
            F.coalesce(F.unix_date("event_day"), F.lit(_NULL_DAY))
        ]

    offset_in_day = F.pmod(
        F.xxhash64(bitmap_word_index("event_id")), lookup_by_day(day_rows.values())
    )
    return lookup_by_day(accumulate(day_rows.values(), initial=0)) + offset_in_day


def once_by_day(events: DataFrame, census: EventStats) -> DataFrame:
    """Deduplicate events and repartition them by day into evenly sized, bounded partitions, regardless of skew.

    Duplicates land in the same partition, so one shuffle and one sort cover both operations. A separate
    deduplication shuffle runs first only if an event may have enough duplicates to skew its partition.
    """
    day_rows = census.day_rows or {_NULL_DAY: 1}
    total_rows = sum(day_rows.values())
    cores = events.sparkSession.sparkContext.defaultParallelism
    preferred_rows = max(USUAL_TASK_ROWS, math.ceil(total_rows / _TASKS_WITHOUT_SPILL))
    task_rows = min(
        max(math.ceil(total_rows / cores), MIN_TASK_ROWS), preferred_rows, MAX_TASK_ROWS
    )
    shuffle_input = (
        events.distinct()
        if census.copies > min(census.timed // cores + 1, task_rows)
        else events
    )

    key = ("event_day", "event_id")
    dedup_window = Window.partitionBy(*key, "_task").orderBy(
        "event_id", *events.drop(*key).columns
    )
    return (
        shuffle_input.withColumn(
            "_task",
            F.call_function(
                "div", _partition_position(day_rows), F.lit(task_rows)
            ).cast("int"),
        )
        .repartitionById(math.ceil(total_rows / task_rows), "_task")
        .withColumn(
            "_is_copy", F.row_number().over(dedup_window) > F.rank().over(dedup_window)
        )
        .where("NOT _is_copy")
        .drop("_task", "_is_copy")
    )
