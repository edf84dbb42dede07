"""DataFrame helpers shared by several operators."""

import math
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.llm.arrays import slice_by_bytes

MAX_BROADCAST_IDS = 2_000_000
_MIN_BUCKETS = 64

# Spark's default allows Arrow batches of up to 64 MB, and each task holds several off-heap copies of a batch.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1_900_000


def sanitize_text(text_col: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 with replacement characters.

    As a side effect, lowers the session's Arrow batch size limit unless it is already set.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    return F.coalesce(F.make_valid_utf8(text_col), F.lit(""))


def _release_memory() -> None:
    """Release unused memory, since workers are reused and the Arrow and numpy allocators cannot share it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    text_col: str,
    func: Callable[..., pa.Array],
    return_type: str,
    chunk_bytes: int,
    *extra_cols: Column,
) -> Column:
    """Apply `func` as an Arrow UDF to `text_col` and `extra_cols`, in chunks of whole texts of about `chunk_bytes`."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                func(*batch[chunk].flatten())
                for chunk in slice_by_bytes(batch.field(0), chunk_bytes)
            )
        _release_memory()

    # Mark the UDF nondeterministic so the optimiser does not copy it into a filter and evaluate it twice.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        F.struct(sanitize_text(text_col), *extra_cols)
    )


def rebatch_by_text_bytes(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int, text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Regroup a task's rows into batches with about `chunk_bytes` of `text_col`, regardless of Spark's batching."""
    _release_memory()
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        *full_batches, remainder = (
            combined[chunk] for chunk in slice_by_bytes(combined[text_col], chunk_bytes)
        )
        yield from full_batches
        pending = [remainder]
    yield from pending
    _release_memory()


def top_k_by_count(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return at most `limit` rows with the highest `count`. The cutoff comes from a histogram to avoid a full sort."""
    bucket = F.floor(4 * F.log2("count"))
    histogram = sorted(
        counts_df.groupBy(bucket.alias("tier")).agg(F.count("*")).collect(),
        reverse=True,
    )
    num_top_buckets = bisect_right(
        list(accumulate(num_rows for _, num_rows in histogram)), limit
    )
    return counts_df.where(
        bucket.isin([row.tier for row in histogram[:num_top_buckets]])
    ).toArrow()


def broadcast_if_small(ids_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame of ids if it has at most `MAX_BROADCAST_IDS` rows."""
    return F.broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_IDS else ids_df


def choose_num_buckets(df: DataFrame, total_size: int, bucket_size: int) -> int:
    """Return enough buckets to split `total_size` into about `bucket_size` each and to load the cluster evenly."""
    return max(
        _MIN_BUCKETS,
        2 * df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_size / bucket_size),
    )
