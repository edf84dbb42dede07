"""Tests for deduplicating events and partitioning them by day."""

from pyspark.sql import functions as F

from cartwake.functions.time import DAY
from cartwake.operators.daily_files import once_by_day, collect_event_stats
from cartwake.operators.events import prepare_events
from tests.building import NEW_YEAR_EPOCH, bronze, item, order
from tests.comparing import to_multiset


def test_partition_size_is_bounded_for_skewed_days(spark):
    bronze_df = spark.range(2_000_000).selectExpr(
        "id AS event_id", f"{NEW_YEAR_EPOCH} + int(id % 9 = 0) * {DAY} AS time_stamp"
    )
    partitioned_df = once_by_day(
        prepare_events(bronze_df), collect_event_stats(bronze_df)
    )
    partition_sizes = [
        row_count
        for _, row_count in partitioned_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 2_000_000
    assert max(partition_sizes) < 150_000


def test_removes_only_exact_duplicate_rows(spark):
    versions = [
        order(1, item(price=price), event_id=1, ip=ip)
        for price in ("1", "2")
        for ip in ("a", None)
    ]
    bronze_df = bronze(spark, versions * 2 + [{}] * 2000)
    deduplicated_df = once_by_day(
        prepare_events(bronze_df), collect_event_stats(bronze_df)
    ).where("event_id = 1")
    assert to_multiset(
        deduplicated_df.selectExpr("cart_products[0].price", "ip")
    ) == to_multiset((p, ip) for p in "12" for ip in ("a", None))
