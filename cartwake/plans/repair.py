"""Replay partially parsed messages to recover missing order IDs, timestamps, options and campaign tags."""

import logging

from pyspark.sql import DataFrame

from cartwake.operators.messages import recover_partial_messages
from cartwake.schemas import MESSAGE_KEY
from cartwake.session import run_concurrently, stored
from cartwake.sources.lake import Lake

log = logging.getLogger(__name__)


def repair_messages(messages: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite and return the lake's repaired events. Messages with unrecovered values are also quarantined.

    `messages` may be the topic archive or an ingested Bronze table, which retains partially parsed messages' payloads.
    """
    events = stored(recover_partial_messages(messages))
    incomplete = events.where("lost_values > 0").select(
        *MESSAGE_KEY, "payload", "lost_values"
    )
    repaired_count, quarantined_count = run_concurrently(
        lake.spark,
        lambda: lake["repaired_events"].replace(events.drop("payload")),
        lambda: lake["unrepaired_messages"].replace(incomplete),
    )
    log.info(
        "repaired %d messages, of which %d still lose a value",
        repaired_count,
        quarantined_count,
    )
    return lake["repaired_events"].read()
