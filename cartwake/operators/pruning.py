"""Data skipping filters that let incremental jobs prune stored files unaffected by incoming rows."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 4096
MAX_SPANS = 16


def merge_spans(spans: list[tuple[int, int]], max_spans: int) -> list[tuple[int, int]]:
    """Merge `spans` into at most `max_spans` intervals, preserving the widest gaps."""
    if not spans:
        return []
    (start, end), *rest = sorted(spans)
    gaps = []
    for low, high in rest:
        if low > end + 1:
            gaps.append((end, low))
        end = max(end, high)
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_spans - 1]
    boundaries = [
        start,
        *(boundary for gap in sorted(widest_gaps) for boundary in gap),
        end,
    ]
    return list(zip(boundaries[::2], boundaries[1::2], strict=True))


def build_range_filter(
    incoming: DataFrame,
    low_col: str,
    high_col: str | None = None,
    *,
    block: int,
    margin: int = 0,
) -> Column:
    """Build a filter matching at least the rows whose [`low_col`, `high_col`] is within `margin` of an incoming row's.

    Incoming min/max bounds are computed per `block` of values, so a few late-arriving rows don't force a full
    history scan. The filter uses only simple comparisons, which can be pushed down to Parquet statistics.
    """
    high_col = high_col or low_col
    block_stats = (
        incoming.groupBy(F.expr(f"`{low_col}` div {block}"))
        .agg(F.min(low_col), F.max(high_col))
        .take(MAX_BLOCKS + 1)
    )
    if len(block_stats) > MAX_BLOCKS:
        return F.lit(True)
    spans = merge_spans(
        [(start - margin, end + margin) for _, start, end in block_stats], MAX_SPANS
    )
    return reduce(
        or_,
        ((F.col(high_col) >= start) & (F.col(low_col) <= end) for start, end in spans),
        F.lit(False),
    )
