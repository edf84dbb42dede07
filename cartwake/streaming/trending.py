"""Streaming top-N most viewed products per one-hour sliding window.

Spark's state store holds the view counts per window and product. Counts only increase, so a window's new
top N can be computed from its stored top N and the products whose count changed in the batch.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwake.functions.time import HOUR
from cartwake.operators.events import is_view
from cartwake.operators.messages import parse_typed_events
from cartwake.operators.pruning import build_range_filter
from cartwake.session import cached
from cartwake.sources.lake import Lake
from cartwake.sources.table import SourceOffset
from cartwake.streaming.runner import start_batches

WINDOW, SLIDE = "60 minutes", "15 minutes"
TOP_N = 10


def count_views(messages: DataFrame) -> DataFrame:
    """Count views per product and sliding window. Windows are keyed by their start time in epoch seconds."""
    views = parse_typed_events(messages, ("product_id", "cart_products")).where(
        is_view()
    )
    windowed = views.select(F.window("event_time", WINDOW, SLIDE), "product_id")
    return windowed.groupBy(
        F.unix_seconds("window.start").alias("window_second"), "product_id"
    ).agg(F.count("*").alias("views"))


def _rank_top_products(counts: DataFrame) -> DataFrame:
    # Spark applies the rank limit in each task before the shuffle, so no partition receives all of a window's products.
    rank_window = Window.partitionBy("window_second").orderBy(
        F.desc("views"), "product_id"
    )
    return counts.withColumn("view_rank", F.row_number().over(rank_window)).where(
        F.col("view_rank") <= TOP_N
    )


def _merge_top_products(stored_top_n: DataFrame, batch_top_n: DataFrame) -> DataFrame:
    candidates = stored_top_n.join(
        batch_top_n, "window_second", "left_semi"
    ).unionByName(batch_top_n)
    return _rank_top_products(
        candidates.groupBy("window_second", "product_id").agg(
            F.max("views").alias("views")
        )
    )


def start_trending(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain the table of top products per window. Late views are always counted."""
    table = lake["trending_products"]

    # A replayed batch must be recomputed to commit Spark's state, and yields the same top products.
    def process_batch(updated_counts: DataFrame, _: SourceOffset) -> None:
        if not table.exists():
            table.upsert(_rank_top_products(updated_counts))
            return
        with cached(_rank_top_products(updated_counts)) as batch_top_n:
            table.upsert(
                _merge_top_products(
                    table.read(
                        build_range_filter(batch_top_n, "window_second", block=HOUR)
                    ),
                    batch_top_n,
                )
            )
        table.compact()

    return start_batches(
        count_views(messages), process_batch, lake, "trending", interval
    )


def read_trending(lake: Lake) -> DataFrame:
    """Return the top products for every window so far."""
    window_start = F.timestamp_seconds("window_second").alias("window_start")
    return (
        lake["trending_products"]
        .read()
        .select(window_start, "view_rank", "product_id", "views")
    )
