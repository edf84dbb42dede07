"""Tests comparing skew-resistant joins with naive reference implementations."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwake.operators.joins import Dimension, asof_join, lookup_join, salted_join
from cartwake.operators.pruning import merge_spans, build_range_filter
from cartwake.session import configured
from tests.building import make_df
from tests.comparing import to_multiset, get_final_plan

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FACT_ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """Return a fact DataFrame in which a third of the rows have key 0."""
    return spark.range(0, FACT_ROW_COUNT, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )


def test_lookup_join_matches_null_keys(spark):
    facts_df = make_df(spark, [(1,), (1,), (2,), (None,)], "key int")
    lookup_df = make_df(
        spark, [(1, "one"), (None, "none"), (3, "three")], "key int, name string"
    )
    assert to_multiset(lookup_join(facts_df, lookup_df, ["key"])) == to_multiset(
        [(1, "one"), (1, "one"), (2, None), (None, "none")]
    )


def test_lookup_join_allows_aqe_to_split_skewed_partitions(spark, skewed):
    aggressive_skew_config = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, NO_BROADCAST_CONFIG | aggressive_skew_config):
        assert "skew=true" in get_final_plan(
            lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        )


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, skewed):
    lookup_df = spark.range(0, FACT_ROW_COUNT, 2).selectExpr(
        "id AS key", "-id AS value"
    )
    with configured(
        spark,
        NO_BROADCAST_CONFIG
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        joined_rows = (
            salted_join(skewed, lookup_df, "key")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert to_multiset(row[:-1] for row in joined_rows) == to_multiset(
        skewed.join(lookup_df, "key", "left")
    )
    assert (
        max(to_multiset((row.task,) for row in joined_rows).values())
        < FACT_ROW_COUNT / 4
    )


def test_dimension_is_broadcast_only_within_size_limit(spark, skewed):
    dimension = Dimension.measured(
        spark.range(100).selectExpr("id AS key", "repeat('x', 1000) AS name"), "key"
    )
    assert 100_000 < dimension.size_bytes < 110_000
    with configured(spark, NO_BROADCAST_CONFIG):
        assert "SortMergeJoin" not in get_final_plan(dimension.attach(skewed))
        with configured(spark, {"spark.cartwake.broadcastLimitBytes": "100000"}):
            assert "SortMergeJoin" in get_final_plan(dimension.attach(skewed))


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("tolerance", [0, 7])
def test_asof_join_finds_nearest_match(spark, forward, tolerance):
    rng = Random(tolerance)
    left_rows, right_rows = (
        [
            (rng.choice(("a", "a", "b", None)), rng.randint(1, 150), row_id)
            for row_id in range(count)
        ]
        for count in (300, 80)
    )

    def find_nearest(key, timestamp):
        low, high = (
            (timestamp, timestamp + tolerance)
            if forward
            else (timestamp - tolerance, timestamp)
        )
        candidates = [
            (t, row_id)
            for k, t, row_id in right_rows
            if key is not None and k == key and low <= t <= high
        ]
        return (min if forward else max)(candidates, default=None)

    schema = "key string, time_stamp bigint, number int"
    joined_df = asof_join(
        make_df(spark, left_rows, schema),
        make_df(spark, right_rows, schema),
        ["key"],
        tolerance,
        forward=forward,
    )
    assert to_multiset(joined_df) == to_multiset(
        (*row, find_nearest(*row[:2])) for row in left_rows
    )


@given(
    st.lists(
        st.lists(st.integers(0, 99), min_size=2, max_size=2).map(sorted).map(tuple)
    ),
    st.integers(1, 5),
)
def test_merged_spans_cover_all_input_spans(spans, limit):
    merged = merge_spans(spans, limit)
    assert len(merged) <= limit
    assert all(
        any(start <= low and high <= end for start, end in merged)
        for low, high in spans
    )


def test_range_filter_stays_selective_with_outlier(spark):
    incoming_df = make_df(spark, [(5,), (9000,), (9002,)], "id bigint")
    filtered_df = spark.range(10_000).where(
        build_range_filter(incoming_df, "id", block=100, margin=1)
    )
    assert to_multiset(filtered_df) == to_multiset(zip([4, 5, 6, *range(8999, 9004)]))
    assert (
        spark.range(10)
        .where(build_range_filter(incoming_df.limit(0), "id", block=100))
        .isEmpty()
    )
