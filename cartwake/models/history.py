"""Shared helpers for models trained on events before a cutoff date."""

import logging
from datetime import date

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


def warn_if_empty(history: DataFrame, cutoff: date) -> bool:
    """Return whether `history` is empty, logging a warning if so. This usually means the cutoff is too early."""
    if is_empty := history.isEmpty():
        log.warning(
            "there is no history before %s to learn from; choose a later cutoff", cutoff
        )
    return is_empty
