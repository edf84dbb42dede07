"""Page flow analysis: session entries, transitions between page types, and exits.

Events are sorted only within each device's 30-minute bucket, so bot traffic is spread across many tasks.
Entries, exits and cross-bucket transitions are derived from each bucket's first and last event.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.operators.events import deduplicate_events
from cartwake.operators.sessions import with_time_bucket, assign_sessions
from cartwake.session import materialize

_TRANSITION_KEYS = ("step_kind", "from_collection", "to_collection")
_BUCKET_KEYS = ["_cell", "device_id"]


def _transitions_within_buckets(events: DataFrame) -> DataFrame:
    """Aggregate page type transitions per time bucket. `opens` flags the row for the bucket's first event."""
    bucket_window = Window.partitionBy(_BUCKET_KEYS).orderBy("time_stamp", "event_id")
    return (
        with_time_bucket(
            deduplicate_events(
                events,
                "device_id",
                "time_stamp",
                F.col("collection").alias("to_collection"),
            )
        )
        .withColumn("from_collection", F.lag("to_collection").over(bucket_window))
        .withColumn(
            "seconds", F.col("time_stamp") - F.lag("time_stamp").over(bucket_window)
        )
        .groupBy(
            *_BUCKET_KEYS,
            "from_collection",
            "to_collection",
            F.isnull("seconds").alias("opens")
        )
        .agg(
            F.count("*").alias("steps"),
            F.sum("seconds").alias("seconds"),
            F.max(F.struct("time_stamp", "event_id")).alias("latest"),
        )
    )


def _boundary_transitions(buckets: DataFrame) -> DataFrame:
    """Return the transition into each time bucket and the exit from each session's last bucket."""
    session_window = Window.partitionBy("device_id", "visit").orderBy("first_second")
    gap_seconds = F.col("first_second") - F.lag("last_second").over(session_window)
    null = F.lit(None)

    def build_step(step_kind: Column, *values: Column) -> Column:
        fields = zip((step_kind, *values), (*_TRANSITION_KEYS, "seconds"), strict=True)
        return F.struct(
            *(value.alias(name) for value, name in fields), F.lit(1).alias("steps")
        )

    inbound_kind = F.when(gap_seconds.isNull(), "entry").otherwise("move")
    inbound_step = build_step(
        inbound_kind,
        F.lag("closing").over(session_window),
        F.col("opening"),
        gap_seconds,
    )
    exit_step = F.when(
        F.lead("visit").over(session_window).isNull(),
        build_step(F.lit("exit"), F.col("closing"), null, null),
    )
    steps = buckets.select(
        "device_id",
        "visit",
        F.array_compact(F.array(inbound_step, exit_step)).alias("both"),
    )
    return steps.select("device_id", "visit", F.inline("both"))


def page_flow(events: DataFrame) -> DataFrame:
    """Aggregate `steps`, `sessions` and `total_seconds` by step kind, source collection and target collection.

    Each session has an `entry`, a `move` between consecutive events, and an `exit`. Only moves have a duration.
    """
    transitions = materialize(_transitions_within_buckets(events))
    buckets = assign_sessions(
        transitions.groupBy(_BUCKET_KEYS).agg(
            F.min("latest.time_stamp").alias("first_second"),
            F.max("latest.time_stamp").alias("last_second"),
            F.max_by("to_collection", "opens").alias("opening"),
            F.max_by("to_collection", "latest").alias("closing"),
        )
    )
    moves = transitions.where("NOT opens").withColumn("step_kind", F.lit("move"))
    boundary_steps = _boundary_transitions(buckets)
    return (
        boundary_steps.union(
            moves.join(buckets, _BUCKET_KEYS).select(boundary_steps.columns)
        )
        .groupBy(*_TRANSITION_KEYS, "device_id", "visit")
        .agg(F.sum("steps").alias("steps"), F.sum("seconds").alias("seconds"))
        .groupBy(*_TRANSITION_KEYS)
        .agg(
            F.sum("steps").alias("steps"),
            F.count("*").alias("sessions"),
            F.sum("seconds").alias("total_seconds"),
        )
    )
