"""Streaming sessionization.

Spark's session windows either drop late events or rewrite every session on every batch. Instead, each
batch is sessionized independently and merged with the stored sessions that fall within the session gap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwake.functions.time import HOUR
from cartwake.operators.events import is_order
from cartwake.operators.messages import parse_typed_events
from cartwake.operators.pruning import build_range_filter
from cartwake.operators.sessions import (
    SESSION_GAP,
    SessionMetric,
    assign_sessions,
    merge_partial_sessions,
    session_bounds,
    visits,
)
from cartwake.session import cached
from cartwake.sources.datasets import ensure_parallelism
from cartwake.sources.lake import Lake
from cartwake.sources.table import TOMBSTONE_COLUMN, SourceOffset
from cartwake.streaming.runner import start_batches


def _build_session_measures() -> dict[str, SessionMetric]:
    return {
        "messages": SessionMetric(F.sum, F.lit(1)),
        "has_order": SessionMetric(F.max, is_order()),
    }


def _compute_session_changes(
    stored_sessions: DataFrame, batch_sessions: DataFrame
) -> DataFrame:
    """Return upserts for new or extended sessions, and tombstones for the stored sessions merged into them."""
    merge_candidates = stored_sessions.join(batch_sessions, "device_id", "left_semi")
    partial_sessions = assign_sessions(
        batch_sessions.withColumn("is_fresh", F.lit(True)).unionByName(
            merge_candidates, allowMissingColumns=True
        )
    )
    upserts = merge_partial_sessions(
        partial_sessions,
        _build_session_measures() | {"is_fresh": SessionMetric(F.max, "is_fresh")},
    ).where("is_fresh")
    tombstones = (
        partial_sessions.where("is_fresh IS NULL AND visit < first_second")
        .drop("visit")
        .withColumn(TOMBSTONE_COLUMN, F.lit(True))
    )
    return upserts.unionByName(tombstones, allowMissingColumns=True).drop("is_fresh")


def start_sessions(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain the live sessions table. A late message may extend a session or merge two."""
    table = lake["live_sessions"]

    def process_batch(batch: DataFrame, offset: SourceOffset) -> None:
        batch_sessions = visits(
            parse_typed_events(
                ensure_parallelism(batch), ("device_id", "order_id", "cart_products")
            ),
            **_build_session_measures()
        )
        if not table.exists():
            table.upsert(batch_sessions, offset)
            return
        with cached(batch_sessions):
            # Stored sessions only grow, so if one version matches the range filter, all later versions do too.
            range_filter = build_range_filter(
                batch_sessions,
                "first_second",
                "last_second",
                block=HOUR,
                margin=SESSION_GAP,
            )
            table.upsert(
                _compute_session_changes(table.read(range_filter), batch_sessions),
                offset,
            )
        table.compact()

    return start_batches(messages, process_batch, lake, "sessions", interval)


def read_sessions(lake: Lake) -> DataFrame:
    """Return all sessions so far, including open ones."""
    return (
        lake["live_sessions"]
        .read()
        .select("device_id", *session_bounds(), "messages", "has_order")
    )
