"""End-to-end CLI tests, from an archived topic to the dashboard tables in a single lake."""

import csv
import json
from ipaddress import ip_address
from itertools import count

import pyarrow.parquet as pq
import pytest

from cartwake import schemas
from cartwake.cli import build_parser
from cartwake.operators.agents import ATTRIBUTES, FLAG_COLUMNS
from cartwake.queries import gold, streams
from cartwake.sources.datasets import get_input_path
from cartwake.sources.release import Release
from tests.building import NEW_YEAR_EPOCH, make_arrow_table, item, make_message, order
from tests.comparing import assert_matches_sql, to_multiset, read_input_rows


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr("signal.signal", lambda *_: None)

    def run_command(*argv) -> str:
        args = build_parser().parse_args(list(map(str, argv)))
        args.run(spark, args)
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_end_to_end_from_topic_to_dashboards(
    spark, run, lake, awkward_dir, tmp_path
):
    lake_args = ("--lake", lake.root)
    range_file = tmp_path / "ranges.csv"
    with range_file.open("w", encoding="utf-8", newline="") as file:
        rows = (row.values() for row in read_input_rows(awkward_dir, "ip_ranges"))
        csv.writer(file, quoting=csv.QUOTE_NOTNULL).writerows(rows)

    run("load-ranges", *lake_args, range_file)
    run("load-catalog", *lake_args, get_input_path(awkward_dir, "product_catalog"))
    run(
        "stream",
        "ingest",
        *lake_args,
        "--archive",
        get_input_path(awkward_dir, "topic_messages"),
    )
    assert run("export", *lake_args).startswith(
        f"{len(read_input_rows(awkward_dir, 'topic_messages'))} events in export-"
    )
    assert run("export", *lake_args) == "nothing to export\n"

    crawl_args = (
        "crawl",
        *lake_args,
        "--recording",
        get_input_path(awkward_dir, "page_responses"),
    )
    assert run(*crawl_args) != run(*crawl_args) == "0 products crawled\n"

    run("refresh", *lake_args)
    assert (
        run("refresh", *lake_args)
        == "0 events added to Silver, 0 rows of daily revenue changed\n"
    )
    assert_matches_sql(
        lake["revenue_daily"].read(), streams.STREAM_REVENUE_DAILY_SQL, awkward_dir
    )
    assert f"{lake['silver_events'].read().count()} events\n" == run(
        "silver", *lake_args
    )
    rebuilt_folders = lake["silver_events"].folders()
    run("refresh", *lake_args)
    assert lake["silver_events"].folders() == rebuilt_folders

    assert "sales_kpis" in run("gold", *lake_args)
    country_revenue_df = Release(spark, lake.path("gold")).read()["revenue_by_country"]
    assert_matches_sql(
        country_revenue_df, gold.RAW_TO_REVENUE_BY_COUNTRY_SQL, awkward_dir
    )

    run(
        "query",
        "revenue_daily",
        "--data",
        lake.root,
        "--table",
        "daily_from_the_command_line",
    )
    assert_matches_sql(
        spark.table("daily_from_the_command_line"),
        streams.STREAM_REVENUE_DAILY_SQL,
        awkward_dir,
    )

    run(
        "unload",
        *lake_args,
        "gold/revenue_daily",
        "--output",
        tmp_path / "daily",
        "--format",
        "orc",
    )
    assert_matches_sql(
        spark.read.orc(str(tmp_path / "daily")),
        streams.STREAM_REVENUE_DAILY_SQL,
        awkward_dir,
    )
    run("raw-report", *lake_args, get_input_path(awkward_dir, "topic_messages"))
    assert to_multiset(lake["revenue_by_country"].read()) == to_multiset(
        country_revenue_df
    )
    run("summarize", *lake_args)
    assert (
        sum(row.events for row in lake["user_agent_dim"].read().collect())
        == lake["user_agents"].read().count()
    )
    assert "staged_events\tsuperseded" in run("status", *lake_args)


def test_live_crawl_requires_domains(run, lake):
    with pytest.raises(SystemExit):
        run("crawl", "--lake", lake.root)


@pytest.fixture
def send(tmp_path):
    """Provide a function that appends messages to an archive and returns its `--archive` arguments."""
    archive_dir = tmp_path / "archive"
    offsets = count()
    archive_dir.mkdir()

    def append_events(*events: dict) -> tuple:
        messages = [
            make_message(next(offsets), {"time_stamp": NEW_YEAR_EPOCH, **event})
            for event in events
        ]
        pq.write_table(
            make_arrow_table(messages, schemas.MESSAGES),
            archive_dir / f"{next(offsets)}.parquet",
        )
        return "--archive", archive_dir

    return append_events


@pytest.fixture
def file(tmp_path):
    def write_file(name: str, text: str):
        (tmp_path / name).write_text(text)
        return tmp_path / name

    return write_file


def test_updated_ip_ranges_and_agent_rules_apply_to_existing_and_new_events(
    spark, run, lake, send, file, empty_dir
):
    lake_args = ("--lake", lake.root)
    site_args = ("--recording", get_input_path(empty_dir, "page_responses"))
    visitor = {
        "ip": "2001:db8::7",
        "user_agent": "Gizmo/4.2 Chrome/1",
        "device_id": "d",
    }

    def read_gold_orders(table: str, column: str):
        return to_multiset(
            Release(spark, lake.path("gold")).read()[table].select(column, "orders")
        )

    ipv4_ranges = file("narrow.csv", "1,9,AA,Aland,-,-,1,2")
    run(
        "catch-up",
        *lake_args,
        *site_args,
        *send(order(1, item(), **visitor)),
        "--ranges",
        ipv4_ranges,
    )
    assert read_gold_orders("revenue_by_country", "country") == to_multiset([(None, 1)])

    range_start = int(ip_address("2001:db8::"))
    ipv6_ranges = file(
        "wide.csv", f"{range_start},{range_start + 9},SX,Sixland,-,-,1,2\nnonsense"
    )
    assert (
        run("load-ranges", *lake_args, ipv6_ranges, "--dual-stack")
        == "1 ranges, 1 lines quarantined\n"
    )
    assert read_gold_orders("revenue_by_country", "country") == to_multiset(
        [("Sixland", 1)]
    )

    rule_values = {
        name: name in FLAG_COLUMNS or f"own {name}" for name in ATTRIBUTES
    } | {"browser_version": "{version}"}
    rule = "\n".join(
        f"{name} = {json.dumps(value)}" for name, value in rule_values.items()
    )
    run(
        "load-agent-rules",
        *lake_args,
        file("rules.toml", f'[[rule]]\ntoken = "Gizmo/"\n{rule}'),
    )
    archive_args = send(order(2, item(), **visitor))
    run("catch-up", *lake_args, *site_args, *archive_args)
    run("stream", "enrich", *lake_args, *archive_args)
    run("gold", *lake_args)

    expected_attributes = tuple((rule_values | {"browser_version": "4.2"}).values())
    for name in ("user_agents", "silver_events", "live_silver_events"):
        assert to_multiset(lake[name].read().select(*ATTRIBUTES)) == to_multiset(
            [expected_attributes] * 2
        )
    assert to_multiset(
        lake["live_silver_events"].read().select("country")
    ) == to_multiset([("Sixland",)] * 2)
    assert read_gold_orders("revenue_by_country", "country") == to_multiset(
        [("Sixland", 2)]
    )
    assert read_gold_orders("sales_by_device", "device_class") == to_multiset(
        [("bot", 2)]
    )
    assert to_multiset(
        lake["customers"].read().select("customer", "events", "orders")
    ) == to_multiset([("d", 2, 2)])


def test_payloads_are_deduplicated_in_bronze_and_warehouse(
    spark, run, lake, send, tmp_path
):
    lake_args = ("--lake", lake.root)
    warehouse_dir = tmp_path / "warehouse"
    for devices, new_row_count in (("aab", 2), ("bc", 1), ("a", 0)):
        run(
            "stream",
            "ingest",
            *lake_args,
            "--deduplicate",
            *send(*({"device_id": device} for device in devices)),
        )
        run("export", *lake_args)
        assert (
            run("unload", *lake_args, "bronze_events", "--output", warehouse_dir)
            == f"{new_row_count} rows delivered\n"
        )
    delivered_df = spark.read.parquet(str(warehouse_dir)).select(
        "device_id", "delivery_no"
    )
    assert to_multiset(delivered_df) == to_multiset([("a", 1), ("b", 1), ("c", 2)])


def test_only_models_accept_cutoff_and_warn_on_empty_history(run, awkward_dir, caplog):
    run("query", "purchase_propensity", "--data", awkward_dir, "--cutoff", "1970-01-01")
    assert "no history before 1970-01-01" in caplog.text
    with pytest.raises(SystemExit, match="takes no cutoff"):
        run("query", "sales_kpis", "--data", awkward_dir, "--cutoff", "2024-01-01")
