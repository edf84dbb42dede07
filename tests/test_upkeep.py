"""Tests for lake maintenance jobs: refresh, customer updates, delivery, rule parsing and message repair."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartwake import schemas
from cartwake.functions.repair import coerce_to_type
from cartwake.operators.agents import parse_overrides
from cartwake.plans.checks import ReconciliationError
from cartwake.plans.customers import update_customers
from cartwake.plans.delivery import Target, deliver
from cartwake.plans.refresh import RefreshCounts, refresh_lake
from cartwake.plans.silver import merge_into_silver
from cartwake.queries import upkeep
from cartwake.queries.messages import EVENT_CLEAN_SQL, EVENT_PARSE_SQL
from cartwake.session import configured
from cartwake.sources.datasets import get_input_path
from cartwake.sources.lake import Lake
from cartwake.sources.site import RecordedSite
from cartwake.sources.topic import stream_archive
from tests.building import (
    NEW_YEAR_EPOCH,
    bronze,
    make_df,
    item,
    make_message,
    order,
    write_data_folder,
)
from tests.comparing import (
    assert_matches_sql,
    to_multiset,
    run_sql,
    count_shuffled_rows,
)


@pytest.fixture
def own_lake(lake, monkeypatch) -> Lake:
    """Return the test lake, patching `Lake.scratch` so that the query under test uses it."""
    monkeypatch.setattr(Lake, "scratch", lambda _: lake)
    return lake


def test_refresh_ingests_all_data_and_is_idempotent(spark, own_lake, awkward_dir):
    order_lines_df = upkeep.lake_refresh(spark, awkward_dir)
    assert_matches_sql(
        order_lines_df.drop("product_name"), upkeep.EXACT_REFRESHED_LINES, awkward_dir
    )
    product_names = {
        row.product_id: row.product_name or None
        for row in own_lake["product_catalog"].read().collect()
    }
    assert all(
        line.product_name == product_names.get(line.product_id)
        for line in order_lines_df.collect()
    )
    assert (
        own_lake["product_catalog"]
        .read()
        .where("NOT is_crawl AND current_url IS NOT NULL")
        .isEmpty()
    )

    topic_stream = stream_archive(spark, get_input_path(awkward_dir, "topic_messages"))
    assert refresh_lake(
        topic_stream, own_lake, RecordedSite(make_df(spark, [], schemas.PAGE_RESPONSES))
    ) == RefreshCounts(0, 0, 0)
    assert to_multiset(
        own_lake["order_lines"].read().select(order_lines_df.columns)
    ) == to_multiset(order_lines_df)


def test_late_event_and_restated_order_update_only_affected_customers(spark, lake):
    def ingest_events(*events: dict) -> int:
        merge_into_silver(bronze(spark, events), lake)
        return update_customers(lake, bronze(spark, events))

    # The email addresses are synthetic test data.
    assert (
        ingest_events(
            order(1, item(), user_id_db="a", email_address="new@x.example"),
            {"user_id_db": "idle"},
        )
        == 2
    )
    restated_order = order(
        1, item(), event_id=8, user_id_db="b", time_stamp=NEW_YEAR_EPOCH + 1
    )
    late_event = {
        "event_id": 9,
        "user_id_db": "a",
        "email_address": "old@x.example",
        "time_stamp": NEW_YEAR_EPOCH - 5,
    }
    assert [
        ingest_events(restated_order),
        ingest_events(late_event),
        ingest_events(restated_order, late_event),
    ] == [2, 1, 0]
    customers_df = (
        lake["customers"]
        .read()
        .select("customer", F.unix_seconds("first_seen"), "email_address", "orders")
    )
    expected = [
        ("a", NEW_YEAR_EPOCH - 5, "new@x.example", 0),
        ("b", NEW_YEAR_EPOCH + 1, None, 1),
        ("idle", NEW_YEAR_EPOCH, None, 0),
    ]
    assert to_multiset(customers_df) == to_multiset(expected)


def test_delivery_retry_after_partial_failure_completes_without_duplicates(
    spark, tmp_path
):
    target = Target(str(tmp_path / "out"))
    events_df = spark.range(0, 400, numPartitions=40).toDF("event_id")
    failing_col = F.when(
        F.col("event_id") == 399, F.raise_error("disk full")
    ).otherwise("sent")
    with pytest.raises(Exception, match="disk full"):
        deliver(events_df.withColumn("state", failing_col), target)
    deliver(events_df.withColumn("state", F.lit("sent")), target)
    assert sorted(pq.read_table(target.path)["event_id"].to_pylist()) == list(
        range(400)
    )


def test_incremental_deliveries_shuffle_ids_but_not_event_rows(spark, tmp_path):
    target = Target(str(tmp_path / "out"))
    events_df = spark.range(-10_000, 10_000).toDF("event_id")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for predicate in (
            "event_id BETWEEN -70 AND 70",
            "event_id % 1000 <> 0",
            "true",
            "true",
        ):
            assert (
                count_shuffled_rows(spark, deliver, events_df.where(predicate), target)
                < 2000
            )
    delivered = pq.read_table(target.path)
    assert sorted(delivered["event_id"].to_pylist()) == list(range(-10_000, 10_000))
    assert Counter(delivered["delivery_no"].to_pylist()) == {1: 141, 2: 19_840, 3: 19}


def test_keyless_delivery_compares_full_rows_and_rejects_restatements(spark):
    target = Target(table="delivered_totals")
    snapshots = (
        make_df(spark, zip(totals), "total int")
        for totals in ([1], [1, 1, 2], [1, 1, 2])
    )
    assert [deliver(snapshot_df, target) for snapshot_df in snapshots] == [1, 2, 0]
    with pytest.raises(ReconciliationError, match="restated"):
        deliver(make_df(spark, zip([1, 1, 3]), "total int"), target)


@pytest.mark.parametrize(
    "rule",
    [
        "is_bot = true",
        'token = "a"\nis_bot = "yes"',
        'token = "a"\nx = "y"',
        "[[rules]]",
    ],
)
def test_invalid_rule_files_are_rejected(rule):
    with pytest.raises(ValueError, match="rule"):
        parse_overrides(f"[[rule]]\n{rule}")


@pytest.mark.parametrize(
    ("name", "value", "expected", "outcome"),
    [
        ("order_id", " +007\xa0", 7, "recovered"),
        ("order_id", 12.0, 12, "recovered"),
        *(
            ("order_id", value, None, "lost")
            for value in ("7.0", 1.5, True, 2**31, "٣", [1], float("nan"))
        ),
        ("order_id", "", None, None),
        ("time_stamp", NEW_YEAR_EPOCH * 1000 + 999, NEW_YEAR_EPOCH, "recovered"),
        ("time_stamp", 10**12 - 1, None, "lost"),
        ("is_paypal", "false", False, "recovered"),
        *(("is_paypal", value, None, "lost") for value in ("True", 1)),
        ("utm_source", "letter", True, "recovered"),
        ("utm_source", True, True, None),
        ("option", "red", None, "lost"),
        ("option", [7], [None], "lost"),
    ],
)
def test_type_mismatch_is_recovered_or_counted_as_lost(name, value, expected, outcome):
    counts = Counter()
    assert coerce_to_type(value, schemas.EVENT[name].dataType, name, counts) == expected
    assert counts == Counter(filter(None, [outcome]))


def test_repair_handles_nested_fields_and_quarantines_messages_with_lost_values(
    spark, own_lake, tmp_path
):
    # The type-mismatched and truncated payloads are synthetic test data.
    nested_payload = {
        "cart_products": {"amount": "2", "price": "", "option": [{"option_id": 3.0}]},
        "order_id": "x",
    }
    payloads = [
        nested_payload,
        "{'utm_medium':'paid','ip':'é'}",
        {"order_id": 1},
        '{"order_id": "1',
    ]
    input_dir = write_data_folder(
        tmp_path / "data",
        {"topic_messages": [make_message(*pair) for pair in enumerate(payloads)]},
    )
    assert to_multiset(upkeep.partial_message_repair(spark, input_dir)) == to_multiset(
        [
            (0, 0, 3, 1, '{"cart_products":[{"amount":2,"option":[{"option_id":3}]}]}'),
            (0, 1, 1, 0, '{"ip":"é","utm_medium":true}'),
        ]
    )
    assert to_multiset(own_lake["unrepaired_messages"].read()) == to_multiset(
        [(0, 0, json.dumps(nested_payload).encode(), 1)]
    )


def test_repair_covers_all_partial_messages_and_preserves_parsed_values(
    spark, data_dir
):
    partial_messages_sql = f"""SELECT * FROM ({EVENT_CLEAN_SQL}) SEMI JOIN (FROM ({EVENT_PARSE_SQL}) WHERE parse_status = 'partial')
                  USING (msg_partition, msg_offset)"""
    original_rows = {
        (row["msg_partition"], row["msg_offset"]): row
        for row in run_sql(partial_messages_sql, data_dir).to_pylist()
    }
    repaired_records = {
        row[:2]: json.loads(row.record_json)
        for row in upkeep.partial_message_repair(spark, data_dir).collect()
    }
    assert repaired_records.keys() == original_rows.keys()
    for key, row in original_rows.items():
        for field_name, parsed_value in json.loads(row["record_json"]).items():
            assert (
                isinstance(parsed_value, list)
                or repaired_records[key][field_name] == parsed_value
            )
