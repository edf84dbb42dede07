"""Incrementally update the daily revenue table from batch refreshes or a stream."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake import schemas
from cartwake.operators.events import prepare_events
from cartwake.operators.ledger import (
    daily_deltas,
    ledger_entries,
    apply_daily_deltas,
    superseding_entries,
)
from cartwake.operators.pruning import build_range_filter
from cartwake.session import cached
from cartwake.sources.table import TOMBSTONE_COLUMN, SourceOffset, Table

_ORDER_ID_BLOCK_SIZE = 2**16


@dataclass(frozen=True)
class DailyRevenue:
    """The `daily` table and its source `ledger`. `ties` lists tiebreaker columns for an order's events in the same second."""

    ledger: Table
    daily: Table
    ties: Sequence[str] = ("event_id",)

    def apply(self, events: DataFrame, offset: SourceOffset | None = None) -> int:
        """Apply new, late-arriving and restated orders, and return the number of daily rows changed.

        Events already in the ledger have no effect. The daily table tracks its offset in the ledger,
        so the next call recovers from a failure between the two writes.
        """
        entries = ledger_entries(events, self.ties)
        if not self.daily.exists():
            self.daily.create(daily_deltas(entries).schema)
        self._record(entries, offset)
        return self._settle()

    def apply_new_exports(self, bronze: Table) -> int:
        """Run `apply` on the events added to `bronze` since the last call."""
        new_events, end_position = bronze.read_since(self.ledger.position("bronze"))
        if new_events is None:
            return self._settle()
        return self.apply(
            prepare_events(new_events.to(schemas.BRONZE)),
            SourceOffset("bronze", end_position),
        )

    def _record(self, entries: DataFrame, offset: SourceOffset | None) -> None:
        if not self.ledger.exists():
            self.ledger.upsert(entries, offset)
            return
        with cached(entries):
            existing = self.ledger.read(
                build_range_filter(entries, "order_id", block=_ORDER_ID_BLOCK_SIZE)
            )
            self.ledger.upsert(superseding_entries(existing, entries), offset)

    def _settle(self) -> int:
        def compute_daily_updates(new_entries: DataFrame) -> DataFrame:
            return apply_daily_deltas(
                self.daily.read(), daily_deltas(new_entries)
            ).withColumn(TOMBSTONE_COLUMN, F.col("orders") == 0)

        changed_count = self.daily.follow(self.ledger, "ledger", compute_daily_updates)
        self.ledger.compact()
        self.daily.compact()
        return changed_count
