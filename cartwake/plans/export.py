"""Export staged events to Bronze without pausing ingestion."""

import logging
import time
import uuid
from typing import NamedTuple

from pyspark.sql import functions as F

from cartwake.sources.lake import Lake

log = logging.getLogger(__name__)

_STAGING = "staging"


class Export(NamedTuple):
    export_id: str
    events: int


def export_staging(lake: Lake) -> Export | None:
    """Move committed staging batches into a single new Bronze export. Return None if there are none.

    Bronze commits the export atomically with the offset of its last batch, and staging is then purged only
    up to that offset. Batches that arrive in the meantime go into the next export, and a failure at any
    point causes no data loss or duplicates. Safe to call from any process at any time.
    """
    staging = lake["staged_events"]
    bronze = lake["bronze_events"]
    export_id = f"export-{time.time_ns() // 1_000_000}-{uuid.uuid4().hex[:8]}"
    exported_count = bronze.follow(
        staging,
        _STAGING,
        lambda events: events.withColumn("export_id", F.lit(export_id)),
    )
    staging.retire(bronze.position(_STAGING))
    log.info("exported %d events to Bronze", exported_count)
    return Export(export_id, exported_count) if exported_count else None
