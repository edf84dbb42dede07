"""Tests for streaming queries under incremental and out-of-order delivery, restarts and batch replay."""

import hashlib
from collections.abc import Callable
from pathlib import Path
from random import Random
from threading import Event
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from cartwake import schemas
from cartwake.operators.catalog import MENTION_FIELDS, catalog_upserts, latest_mentions
from cartwake.operators.messages import parse_and_clean_messages
from cartwake.plans.crawl import merge_results
from cartwake.queries import streams
from cartwake.session import configured
from cartwake.sources.datasets import get_input_path
from cartwake.sources.lake import Lake
from cartwake.sources.table import SourceOffset, Table
from cartwake.sources.topic import KafkaTopic, stream_archive
from cartwake.streaming import enrich, ingest, sessions, view_to_order
from cartwake.streaming.runner import run_until
from tests.awkward import awkward_tables
from tests.building import (
    NEW_YEAR_EPOCH,
    make_arrow_table,
    make_df,
    make_message,
    stopped_at,
    topic,
)
from tests.comparing import assert_matches_sql, to_multiset, count_shuffled_rows

STREAMS_WITH_SQL = [
    name.removesuffix("_SQL").lower() for name in vars(streams) if name.endswith("_SQL")
]


@pytest.fixture
def deliver(tmp_path) -> Callable[[list[dict]], str]:
    """Return a function that writes messages to a new archive file and returns the archive path."""
    archive_dir = Path(get_input_path(str(tmp_path), "topic_messages"))
    archive_dir.mkdir()

    def write_messages(messages: list[dict]) -> str:
        pq.write_table(
            make_arrow_table(messages, schemas.MESSAGES),
            archive_dir / f"{len(list(archive_dir.iterdir()))}.parquet",
        )
        return str(archive_dir)

    return write_messages


@pytest.fixture
def resume(
    spark, lake, tmp_path, awkward_dir, monkeypatch
) -> Callable[[str], DataFrame]:
    """Return a function that runs a streaming query on delivered messages. Runs share one lake and compact eagerly."""
    for name in ("product_catalog", "ip_ranges"):
        Path(get_input_path(str(tmp_path), name)).symlink_to(
            get_input_path(awkward_dir, name)
        )
    original_compact = Table.compact
    original_seed = ingest.seed_catalog
    monkeypatch.setattr(
        ingest,
        "seed_catalog",
        lambda df, target: target[ingest.CATALOG].exists() or original_seed(df, target),
    )
    monkeypatch.setattr(
        Table, "compact", lambda table: original_compact(table, writes=2)
    )
    monkeypatch.setattr(Lake, "scratch", lambda _: Lake(spark, lake.root))
    return lambda name: getattr(streams, name)(spark, str(tmp_path))


def make_shuffled_batches() -> list[list[dict]]:
    messages = awkward_tables()["topic_messages"]
    shuffled = Random(1).sample(messages, len(messages))
    return [shuffled[start::3] for start in range(3)]


def fail_before_batch_commit(patch: pytest.MonkeyPatch) -> None:
    """Make streams fail after a batch is written but before Spark commits it to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(
        writer: DataStreamWriter, process_batch: Callable
    ) -> DataStreamWriter:
        def process_then_fail(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, batch_id)
            raise InterruptedError("the machine is gone")

        return original_foreach_batch(writer, process_then_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize("name", STREAMS_WITH_SQL)
def test_result_is_independent_of_batching_and_restarts(
    name, deliver, resume, awkward_dir, monkeypatch
):
    first_batch, second_batch, third_batch = make_shuffled_batches()
    deliver(first_batch)
    resume(name)
    deliver(second_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the machine is gone"
    ):
        fail_before_batch_commit(patch)
        resume(name)
    deliver(third_batch)
    assert_matches_sql(
        resume(name), getattr(streams, f"{name.upper()}_SQL"), awkward_dir
    )


def test_payloads_are_deduplicated_across_restarts(deliver, resume):
    payloads = {}
    for batch in make_shuffled_batches():
        payloads |= {
            (message["msg_partition"], message["msg_offset"]): message["payload"]
            for message in batch
        }
        deliver(batch)
        rows = resume("stream_dedup_messages").collect()
        distinct_payloads = set(payloads.values()) - {None}
        assert to_multiset(
            (row.payload_sha256, payloads[row.msg_partition, row.msg_offset])
            for row in rows
        ) == to_multiset(
            (hashlib.sha256(payload).hexdigest(), payload)
            for payload in distinct_payloads
        )


def test_deduplication_handles_replayed_batch(deliver, resume, monkeypatch):
    deliver([make_message(offset, {"device_id": "d"}) for offset in range(3)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the machine is gone"
    ):
        fail_before_batch_commit(patch)
        resume("stream_dedup_messages")
    deliver([make_message(3, {"device_id": "d"}), make_message(4, {"device_id": "e"})])
    assert to_multiset(
        resume("stream_dedup_messages").select("device_id")
    ) == to_multiset(zip("de"))


def test_small_batch_neither_shuffles_nor_aggregates_a_large_catalog(
    spark, lake, monkeypatch
):
    products_df = spark.range(50_000).selectExpr(
        "id AS product_id", "'u' AS current_url", "'Ring' AS product_name"
    )
    ingest.seed_catalog(products_df.to(schemas.CATALOG), lake)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for batch_id in range(2):
            product_events = [
                {"product_id": str(4999 * n), "current_url": "new", "time_stamp": 1}
                for n in range(10)
            ]
            batch_df = topic(spark, product_events, first_offset=10 * batch_id)
            source_offset = SourceOffset("stream", batch_id)
            assert (
                count_shuffled_rows(
                    spark,
                    ingest.ingest_batch,
                    batch_df,
                    source_offset,
                    lake,
                    [ingest.CATALOG],
                )
                < 200
            )
        lake["ip_ranges"].create(schemas.IP_RANGES)
        monkeypatch.setattr(enrich, "start_batches", lambda _, on_batch, *__: on_batch)
        assert (
            count_shuffled_rows(
                spark, enrich.start_enrichment(batch_df, lake), batch_df, source_offset
            )
            < 200
        )
    assert to_multiset(
        lake["live_silver_events"].read().select("product_name")
    ) == to_multiset([("Ring",)] * 10)


def test_incremental_join_skips_historical_pairs_and_keeps_all_new_pairs_for_hot_key(
    spark, monkeypatch
):
    monkeypatch.setattr(view_to_order, "VIEWS_PER_SALT", 100)
    bot_events_df = spark.range(200_002).selectExpr(
        *("0L AS msg_partition", "id AS msg_offset", "'robot' AS device_id"),
        *(
            f"{NEW_YEAR_EPOCH}L AS time_stamp",
            "id % 2 = 0 AS is_order",
            "7L AS product_id",
        ),
    )
    # Joining the historical views to the historical orders would produce ten billion pairs.
    pairs_df = view_to_order.views_before_orders(
        bot_events_df.where("msg_offset < 2"), bot_events_df.where("msg_offset >= 2")
    )
    assert pairs_df.distinct().count() == pairs_df.count() == 200_001


def test_late_message_merges_two_sessions(spark, lake, deliver):
    def ingest_and_get_session_sizes(*seconds: int) -> list[int]:
        archive_dir = deliver(
            [
                make_message(
                    second, {"device_id": "d", "time_stamp": NEW_YEAR_EPOCH + second}
                )
                for second in seconds
            ]
        )
        sessions.start_sessions(
            stream_archive(spark, archive_dir), lake
        ).awaitTermination()
        return [
            row.messages
            for row in sessions.read_sessions(lake).orderBy("session_start").collect()
        ]

    assert ingest_and_get_session_sizes(0, 3600, 5401) == [1, 1, 1]
    assert ingest_and_get_session_sizes(1800) == [3, 1]


def test_graceful_shutdown_finishes_running_batch(spark, lake, deliver, monkeypatch):
    stop_event = Event()
    original_ingest_batch = ingest.ingest_batch

    def request_stop_then_ingest(*args, **kwargs):
        stop_event.set()
        original_ingest_batch(*args, **kwargs)

    monkeypatch.setattr(ingest, "ingest_batch", request_stop_then_ingest)
    query = ingest.start_ingestion(
        stream_archive(spark, deliver([make_message(0, {})])), lake, "1 second"
    )
    run_until(query, stop_event, poll_seconds=0.05)
    assert not query.isActive
    assert lake[ingest.STAGING].read().count() == 1


def test_replayed_batch_skips_already_committed_outputs(spark, lake, caplog):
    batch_df = topic(
        spark,
        [
            {"product_id": id_, "current_url": "u", "user_agent": "a"}
            for id_ in ("7", "seven")
        ],
    )
    ingest.create_outputs(batch_df, lake)
    assert ingest.summarize_ingestion(lake).isEmpty()
    with stopped_at(lake[ingest.USER_AGENTS], "append"):
        ingest.ingest_batch(batch_df, SourceOffset("stream", 0), lake)
    with caplog.at_level("INFO", "cartwake"):
        replay_counts = [
            ingest.ingest_batch(batch_df, SourceOffset("stream", 0), lake)
            for _ in range(2)
        ]
    assert replay_counts == [
        {ingest.STAGING: 2, ingest.CATALOG: 0, ingest.USER_AGENTS: 2},
        dict.fromkeys(ingest.OUTPUTS, 0),
    ]
    assert "2 rows to user_agents" in caplog.text
    assert to_multiset(ingest.summarize_ingestion(lake)) == to_multiset(
        [(0, 2, 0, 1, 0, 2, 1)]
    )


def test_catalog_upsert_preserves_concurrent_crawl_results(spark, lake):
    catalog = lake[ingest.CATALOG]
    ingest.seed_catalog(
        make_df(spark, [(7, "crawled", False, None)], schemas.CATALOG), lake
    )
    batch_df = parse_and_clean_messages(
        topic(spark, [{"product_id": "7", "current_url": "new"}]), MENTION_FIELDS
    )
    upserts_df = catalog_upserts(catalog.read(), latest_mentions(batch_df))
    merge_results(catalog, make_df(spark, [(7, "Ring", True)], schemas.CRAWL_RESULTS))
    assert catalog.upsert(upserts_df) == 1
    assert to_multiset(catalog.read().to(schemas.CATALOG)) == to_multiset(
        [(7, "crawled", True, "Ring")]
    )
    with pytest.raises(FileExistsError):
        ingest.seed_catalog(catalog.read(), lake)


def test_kafka_uses_credentials_only_with_sasl():
    # These are dummy credentials.
    credentials = {"username": "shop", "password": 'made"up'}
    plaintext_options = KafkaTopic(
        "broker.example:9092", "events", **credentials
    ).options()
    assert plaintext_options == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "PLAINTEXT",
        "subscribe": "events",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    sasl_topic = KafkaTopic(
        "broker.example:9092", "events", security_protocol="SASL_SSL", **credentials
    )
    assert sasl_topic.options()["kafka.sasl.jaas.config"].endswith(
        'required username="shop" password="made\\"up";'
    )
    assert "made" not in repr(sasl_topic)
    with pytest.raises(ValueError, match="needs a user name"):
        KafkaTopic(
            "broker.example:9092", "events", security_protocol="SASL_PLAINTEXT"
        ).options()


def test_kafka_stream_maps_records_to_message_schema(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    reader = mock.create_autospec(DataStreamReader)
    kafka_topic = KafkaTopic("broker.example:9092", "events")
    reader.format.return_value = reader.options.return_value = reader
    reader.load.return_value = make_df(spark, [(b"k", b"{}", 3, 9)], schema)
    messages_df = kafka_topic.stream(
        mock.Mock(readStream=reader, sparkContext=spark.sparkContext)
    )
    reader.format.assert_called_once_with("kafka")
    assert reader.options.call_args.kwargs == kafka_topic.options() | {
        "minPartitions": mock.ANY
    }
    assert messages_df.schema == schemas.MESSAGES
    assert to_multiset(messages_df) == to_multiset([(3, 9, None, b"{}")])
