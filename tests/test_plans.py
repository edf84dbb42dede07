"""Physical plan checks for performance problems that run times on small data would not reveal."""

import re

import pytest

from cartwake.operators.agents import parse_user_agents
from cartwake.operators.daily_files import once_by_day, collect_event_stats
from cartwake.operators.events import prepare_events
from cartwake.operators.messages import parse_and_clean_messages, staged_events
from cartwake.queries.registry import QUERIES
from cartwake.session import configured
from cartwake.sources.datasets import read_input
from tests.comparing import get_final_plan, get_plan

JOIN_QUERIES = (
    "ip_geolocate",
    "ip_geolocate_dual_stack",
    "revenue_by_region_city",
    "top_products",
    "visit_sessions",
    "purchase_funnel",
    "recommendation_performance",
    "referrer_attribution",
    "products_bought_together",
)


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_plan_uses_equi_joins_and_avoids_single_partition_and_python_udfs(
    spark, sample_dir, name
):
    plan = get_plan(QUERIES[name](spark, sample_dir))
    assert (
        re.findall("CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan)
        == []
    )


def test_order_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_plan(QUERIES["revenue_daily"](spark, sample_dir))
    (columns,) = re.findall(r"Scan parquet.*\nOutput \[\d+\]: (.*)", plan)
    assert set(re.findall(r"(\w+)#", columns)) == {
        *("event_id", "time_stamp", "store_id", "order_id"),
        *("currency", "cart_products"),
    }
    assert re.search(r"PushedFilters: .*IsNotNull\(order_id\)", plan)


def test_order_lines_require_one_shuffle(spark, sample_dir):
    assert (
        get_final_plan(QUERIES["order_lines"](spark, sample_dir)).count("Exchange") == 1
    )


def test_top_products_are_limited_before_the_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_plan(QUERIES["top_products"](spark, sample_dir), "simple"),
    )


def test_filter_does_not_reparse_payload(spark, sample_dir):
    staged_df = staged_events(read_input(spark, sample_dir, "topic_messages")).where(
        "time_stamp > 0 AND cart_items > 0"
    )
    assert get_plan(staged_df).count("from_json") == 1


def test_user_agent_codegen_stays_below_jit_method_size_limit(spark, sample_dir):
    messages_df = parse_and_clean_messages(
        read_input(spark, sample_dir, "topic_messages"), ["user_agent"]
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)",
            get_plan(parse_user_agents(messages_df, "msg_offset"), "codegen"),
        )
    assert 0 < max(map(int, method_sizes)) < 8000


def test_write_task_buffers_full_events_only_once(spark, awkward_dir):
    bronze_df = read_input(spark, awkward_dir, "bronze_events")
    output_df = once_by_day(
        prepare_events(bronze_df), collect_event_stats(bronze_df)._replace(copies=0)
    )
    plan = get_plan(output_df.sortWithinPartitions("event_day"), "simple")
    assert re.findall(r"Aggregate|Sort |Exchange", plan) == ["Sort ", "Exchange"]
