"""Tests for batch job outputs, failure recovery and idempotency."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartwake import schemas
from cartwake.functions.time import DAY
from cartwake.operators import dimensions, sales
from cartwake.operators.agents import with_agent_attributes
from cartwake.operators.customers import customer_dim
from cartwake.operators.daily_files import once_by_day, collect_event_stats
from cartwake.operators.events import prepare_events
from cartwake.operators.messages import staged_events
from cartwake.plans import silver
from cartwake.plans.checks import ReconciliationError
from cartwake.plans.daily_revenue import DailyRevenue
from cartwake.plans.export import export_staging
from cartwake.plans.gold import publish_gold
from cartwake.plans.raw_report import report_revenue_by_country
from cartwake.queries import gold, inputs
from cartwake.sources.datasets import get_input_path, read_input
from cartwake.sources.release import Release
from cartwake.sources.table import SourceOffset, Table
from cartwake.streaming.ingest import STAGING, ingest_batch
from tests.building import (
    NEW_YEAR_EPOCH,
    bronze,
    make_df,
    item,
    make_message,
    order,
    stopped_at,
    timed,
    topic,
)
from tests.comparing import (
    assert_matches_sql,
    to_multiset,
    get_final_plan,
    count_shuffled_rows,
)


def ids(table: Table) -> list[int]:
    return sorted(row.event_id for row in table.read().select("event_id").collect())


def days_in(folder: str) -> list[str]:
    return sorted(
        path.name.removeprefix("event_day=")
        for path in Path(folder).glob("event_day=*")
    )


def test_silver_is_partitioned_by_day_and_rerun_replaces_it(spark, lake):
    events_df = bronze(
        spark,
        [{}, {"event_id": 1}, {"time_stamp": NEW_YEAR_EPOCH + DAY}, {"time_stamp": 0}],
    )
    assert [silver.build_silver(events_df, lake) for _ in range(2)] == [2, 2]
    assert (ids(lake["silver_events"]), ids(lake["quarantined_events"])) == (
        [1, 3],
        [4],
    )
    assert list(map(days_in, lake["silver_events"].folders())) == [
        ["2024-01-01", "2024-01-02"]
    ]


def test_heavily_duplicated_events_are_deduplicated_before_repartitioning(spark):
    def count_shuffles(events: list[dict]) -> int:
        bronze_df = bronze(spark, events)
        deduplicated_df = once_by_day(
            prepare_events(bronze_df).select("event_id", "event_day"),
            collect_event_stats(bronze_df),
        )
        assert deduplicated_df.count() == 200
        return get_final_plan(deduplicated_df).count("Exchange")

    assert count_shuffles([{}] * 200 + [{"event_id": 1}]) == 1
    assert count_shuffles([{}] * 200 + [{"event_id": 1}] * 300) == 2


def test_silver_is_not_published_when_reconciliation_fails(spark, lake):
    with pytest.raises(ReconciliationError, match="Bronze has 2"):
        silver.build_silver(
            bronze(spark, [{}, {}]), lake, lambda df: df.where("event_id = 1")
        )
    assert (
        not lake["silver_events"].exists() and not lake["quarantined_events"].exists()
    )


def test_rebuild_reads_wide_columns_once_and_quarantines_events_unchanged(
    spark, lake, awkward_dir
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(urls: pa.Array) -> pa.Array:
        rows_read.add(len(urls))
        return urls

    events_df = read_input(spark, awkward_dir, "bronze_events")
    instrumented_df = events_df.withColumn(
        "current_url", F.arrow_udf(count_reads, "string")("current_url")
    )
    with mock.patch.object(
        dimensions, "with_agent_attributes", wraps=with_agent_attributes
    ) as classify_spy:
        silver.build_silver(
            instrumented_df, lake, inputs.enrichment(spark, awkward_dir)
        )
    assert rows_read.value == events_df.count()
    assert (
        max(to_multiset(classify_spy.call_args.args[0]).values())
        == classify_spy.call_count
        == 1
    )
    assert sorted(lake["quarantined_events"].read().collect()) == sorted(
        silver.untimed_rows(events_df).collect()
    )
    assert "_untimed" not in lake["silver_events"].read().columns


def test_silver_merge_of_ingested_events_prunes_day_partitions(spark, lake):
    def make_events(*days: int):
        messages = [
            make_message(day, {"time_stamp": NEW_YEAR_EPOCH + day * DAY}, partition)
            for day in days
            for partition in range(3)
        ]
        return staged_events(make_df(spark, messages, schemas.MESSAGES)).to(
            schemas.BRONZE
        )

    silver.build_silver(make_events(0, 1, 2), lake)
    for file in Path(lake["silver_events"].path).rglob(
        "event_day=2024-01-0[13]/*.parquet"
    ):
        file.write_text(
            "This damage is made up for the test: reading the file would fail."
        )
    assert silver.merge_into_silver(make_events(1, 3), lake) == 3


def test_silver_merge_is_idempotent_and_writes_only_partitions_with_new_events(
    spark, lake
):
    silver.build_silver(bronze(spark, [{}, {"time_stamp": NEW_YEAR_EPOCH + DAY}]), lake)
    staged_df = bronze(
        spark,
        [
            {},
            {"event_id": 7, "time_stamp": NEW_YEAR_EPOCH - DAY},
            {"event_id": 8, "time_stamp": None},
        ],
    )
    with stopped_at(lake["silver_events"], "append"):
        silver.merge_into_silver(staged_df, lake)
    assert [silver.merge_into_silver(staged_df, lake) for _ in range(2)] == [1, 0]
    assert (ids(lake["silver_events"]), ids(lake["quarantined_events"])) == (
        [1, 2, 7],
        [8],
    )
    assert days_in(lake["silver_events"].folders()[1]) == ["2023-12-31"]


def test_merge_shuffles_each_event_once(spark, lake):
    events_df = bronze(spark, [{}] * 5000 + [{"event_id": 1}])
    assert count_shuffled_rows(spark, silver.merge_into_silver, events_df, lake) < 5500
    assert ids(lake["silver_events"]) == list(range(1, 5001))


def test_customer_dim_does_not_shuffle_every_event(spark):
    customers_df = customer_dim(
        timed(
            spark, [{"user_id_db": "a", "device_id": str(n % 3)} for n in range(5000)]
        )
    )
    assert count_shuffled_rows(spark, customers_df.collect) < 500
    assert to_multiset(
        customers_df.select("customer", "events", "devices")
    ) == to_multiset([("a", 5000, 3)])


def test_gold_publishes_all_tables_and_keeps_them_when_reconciliation_fails(
    spark, awkward_dir, tmp_path, monkeypatch
):
    sources = [
        get_input_path(awkward_dir, name)
        for name in ("bronze_events", "product_catalog", "ip_ranges")
    ]
    publish_gold(spark, *sources, str(tmp_path))
    original_preference = sales.material_preference
    monkeypatch.setattr(
        sales,
        "material_preference",
        lambda df: original_preference(df).where("material IS NOT NULL"),
    )
    with pytest.raises(ReconciliationError, match="material_preference is off"):
        publish_gold(spark, *sources, str(tmp_path))

    tables = Release(spark, str(tmp_path)).read()
    assert len(tables) == 11
    for name, table in tables.items():
        assert_matches_sql(table, getattr(gold, f"{name.upper()}_SQL"), awkward_dir)


def test_restated_order_moves_to_new_day_after_interrupted_run(spark, lake):
    revenue = DailyRevenue(lake["order_ledger"], lake["revenue_daily"])
    revenue.apply(
        timed(
            spark,
            [
                order(1, item()),
                order(2, item(price="5"), time_stamp=NEW_YEAR_EPOCH + DAY),
            ],
        )
    )
    restated = order(
        1,
        item(amount=3),
        item(currency="USD"),
        event_id=10,
        time_stamp=NEW_YEAR_EPOCH + 2 * DAY,
    )
    outdated = order(2, item(price="999"), event_id=11)
    with stopped_at(revenue.daily, "follow"):
        revenue.apply(timed(spark, [restated, outdated]))

    assert [revenue.apply(timed(spark, [restated, outdated])) for _ in range(2)] == [
        3,
        0,
    ]
    expected = [
        (2, "EUR", 1, Decimal(5)),
        (3, "EUR", 1, Decimal(30)),
        (3, "USD", 1, Decimal(10)),
    ]
    assert to_multiset(revenue.daily.read()) == to_multiset(
        (date(2024, 1, day), *values) for day, *values in expected
    )


def test_raw_report_quarantines_invalid_messages(spark, lake):
    # The truncated payload is synthetic test data.
    messages_df = topic(
        spark,
        [
            order(1, item(), time_stamp=NEW_YEAR_EPOCH, ip="0.0.0.5"),
            '{"order_id": 2',
            "{}",
            None,
        ],
    )
    report_df = report_revenue_by_country(
        messages_df, make_df(spark, [(1, 9, "AA", "Aland")], schemas.IP_RANGES), lake
    )
    assert (
        to_multiset(report_df)
        == to_multiset(lake["revenue_by_country"].read())
        == to_multiset([("Aland", "EUR", 1, Decimal(10))])
    )
    quarantined_df = (
        lake["quarantined_messages"]
        .read()
        .select("msg_offset", F.col("payload").cast("string"), "reason")
    )
    expected = [
        (1, '{"order_id": 2', "malformed"),
        (2, "{}", "no_usable_time"),
        (3, None, "malformed"),
    ]
    assert to_multiset(quarantined_df) == to_multiset(expected)


@pytest.mark.parametrize(
    ("table", "step"), [("bronze_events", "follow"), (STAGING, "retire")]
)
def test_failed_export_does_not_lose_or_duplicate_events(spark, lake, table, step):
    def stage_batch(batch_id: int) -> None:
        ingest_batch(
            topic(spark, [{"ip": "a"}, None], 2 * batch_id),
            SourceOffset("stream", batch_id),
            lake,
            [STAGING],
        )

    assert export_staging(lake) is None
    stage_batch(0)
    with stopped_at(lake[table], step):
        export_staging(lake)
    stage_batch(1)
    assert export_staging(lake).events == (4 if step == "follow" else 2)
    stage_batch(1)
    assert export_staging(lake) is None

    assert ids(lake["bronze_events"]) == [0, 1, 2, 3]
    assert set(schemas.EVENT_FIELDS) < set(lake["bronze_events"].read().columns)
    assert lake[STAGING].read().isEmpty()
    assert list(Path(lake[STAGING].path).rglob("*.parquet")) == []
