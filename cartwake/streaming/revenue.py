"""Streaming daily revenue aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartwake.operators.messages import may_contain_field, parse_typed_events
from cartwake.operators.orders import ORDER_FIELDS
from cartwake.plans.daily_revenue import DailyRevenue
from cartwake.schemas import MESSAGE_KEY
from cartwake.sources.lake import Lake
from cartwake.sources.table import SourceOffset
from cartwake.streaming.runner import start_batches


def start_daily_revenue(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain the live daily revenue table. A restated order is retracted from its previous day and currency."""
    revenue = DailyRevenue(
        lake["live_order_ledger"], lake["live_revenue_daily"], ties=MESSAGE_KEY
    )

    # Replays are idempotent without the offset: a replayed batch contains nothing newer than the ledger.
    def process_batch(batch: DataFrame, _: SourceOffset) -> None:
        revenue.apply(
            parse_typed_events(batch.where(may_contain_field("order_id")), ORDER_FIELDS)
        )

    return start_batches(messages, process_batch, lake, "daily_revenue", interval)
