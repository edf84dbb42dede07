"""Command-line interface with one subcommand per job. Run `python -m cartwake --help` to list them."""

import inspect
import logging
import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cartwake import schemas
from cartwake.operators.customers import with_customer_metadata
from cartwake.plans import (
    crawl,
    customers,
    locate,
    refresh,
    rollouts,
    silver,
    summaries,
)
from cartwake.plans.agent_rules import load_active_rules
from cartwake.plans.delivery import Target, deliver
from cartwake.plans.export import export_staging
from cartwake.plans.gold import publish_gold
from cartwake.plans.raw_report import report_revenue_by_country
from cartwake.plans.repair import repair_messages
from cartwake.queries.registry import QUERIES
from cartwake.session import build_session
from cartwake.sources.datasets import read_input, read_location
from cartwake.sources.files import CommitLog
from cartwake.sources.lake import GOLD, TABLE_LAYOUTS, Lake
from cartwake.sources.release import Release
from cartwake.sources.site import LiveSite, RecordedSite, Site
from cartwake.sources.text_files import read_lines
from cartwake.sources.topic import KafkaTopic, stream_archive
from cartwake.streaming import (
    enrich,
    ingest,
    revenue,
    sessions,
    trending,
    view_to_order,
)
from cartwake.streaming.runner import run_until

STREAMING_JOBS = {
    "ingest": ingest.start_ingestion,
    "enrich": enrich.start_enrichment,
    "revenue": revenue.start_daily_revenue,
    "sessions": sessions.start_sessions,
    "trending": trending.start_trending,
    "views": view_to_order.start_view_matching,
}


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.archive:
        return stream_archive(spark, args.archive, args.batch_limit)
    topic = KafkaTopic(
        bootstrap_servers=args.brokers,
        topic=args.topic,
        starting_offsets=args.starting_offsets,
        security_protocol=args.security_protocol,
        sasl_mechanism=args.sasl_mechanism,
        username=args.username,
        password=args.password_file.read_text().strip() if args.password_file else None,
        max_offsets_per_batch=args.batch_limit,
    )
    return topic.stream(spark)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job until all available data is processed or, with --every, until it is stopped."""
    if args.deduplicate and args.job != "ingest":
        raise SystemExit("--deduplicate applies only to the ingest job")
    start_job = (
        partial(ingest.start_ingestion, deduplicate=True)
        if args.deduplicate
        else STREAMING_JOBS[args.job]
    )
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    run_until(
        start_job(
            _read_message_stream(spark, args), Lake(spark, args.lake), args.every
        ),
        stop_event,
    )


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Move completed staging batches to Bronze. Safe to run during ingestion."""
    export = export_staging(Lake(spark, args.lake))
    print(
        f"{export.events} events in {export.export_id}"
        if export
        else "nothing to export"
    )


def _run_load_catalog(spark: SparkSession, args: Namespace) -> None:
    """Seed the lake's product catalog from an existing catalog."""
    product_count = ingest.seed_catalog(
        read_location(spark, args.source, schemas.CATALOG), Lake(spark, args.lake)
    )
    print(f"{product_count} products")


def _run_load_events(spark: SparkSession, args: Namespace) -> None:
    """Seed the lake's Bronze and staging tables from existing events."""
    bronze_df = read_location(spark, args.source, schemas.BRONZE)
    staged_df = (
        read_location(spark, args.staged, schemas.STAGED)
        if args.staged
        else bronze_df.limit(0)
    )
    ingest.seed_events(bronze_df, staged_df, Lake(spark, args.lake))


def _run_load_ranges(spark: SparkSession, args: Namespace) -> None:
    """Activate the IP ranges in a headerless CSV file and backfill the locations in Silver and Gold."""
    lake = Lake(spark, args.lake)
    lines_df = rollouts.roll_out_edition(
        read_lines(spark, args.ranges), lake, dual_stack=args.dual_stack
    )
    valid_count, invalid_count = lines_df.selectExpr(
        "count_if(is_valid)", "count_if(NOT is_valid)"
    ).first()
    print(f"{valid_count} ranges, {invalid_count} lines quarantined")


def _run_load_agent_rules(spark: SparkSession, args: Namespace) -> None:
    """Activate a TOML file of rules for rare user agents and reclassify the stored user agents."""
    print(
        f"{rollouts.roll_out_agent_rules(args.rules.read_text('utf-8'), Lake(spark, args.lake))} rules"
    )


def _build_site(spark: SparkSession, args: Namespace) -> Site:
    if args.recording:
        return RecordedSite(
            read_location(spark, args.recording, schemas.PAGE_RESPONSES)
        )
    return LiveSite(args.domain, args.concurrency)


def _run_crawl(spark: SparkSession, args: Namespace) -> None:
    """Backfill the catalog's product names by crawling the shop's pages."""
    lake = Lake(spark, args.lake)
    site = _build_site(spark, args)
    if args.retry_nameless:
        print(
            f"{crawl.retry_nameless(lake['product_catalog'], site).where('recovered').count()} names recovered"
        )
    else:
        table_paths = lake.path("product_catalog"), lake.path("crawl_results")
        print(
            f"{crawl.backfill_catalog(spark, *table_paths, site, args.products_per_merge)} products crawled"
        )


def _run_locate(spark: SparkSession, args: Namespace) -> None:
    """Geolocate every IP address in a text file and write the results as CSV, overwriting previous output."""
    locate.export_locations(
        spark, args.ranges, args.addresses, args.output, dual_stack=args.dual_stack
    )


def _resolve_source_paths(lake: Lake, args: Namespace) -> tuple[str, str, str]:
    bronze = args.bronze or lake.path("bronze_events")
    catalog = args.catalog or lake.path("product_catalog")
    return bronze, catalog, args.ranges or locate.active_edition_path(lake)


def _run_silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the enriched Silver table from all of Bronze."""
    print(
        f"{silver.publish_silver(spark, *_resolve_source_paths(Lake(spark, args.lake), args), args.lake)} events"
    )


def _run_gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild, reconcile and publish the dashboard tables."""
    lake = Lake(spark, args.lake)
    summary_df = publish_gold(
        spark,
        *_resolve_source_paths(lake, args),
        lake.path(GOLD),
        load_active_rules(lake),
    )
    summary_df.orderBy("table_name").show(truncate=False)


def _print_changes(counts: refresh.RefreshCounts) -> None:
    print(
        f"{counts.events} events added to Silver, {counts.revenue} rows of daily revenue changed"
    )


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update Silver, the customer table and daily revenue from new Bronze exports."""
    _print_changes(refresh.process_new_exports(Lake(spark, args.lake)))


def _run_catch_up(spark: SparkSession, args: Namespace) -> None:
    """Ingest the topic, export it, crawl the pending products, and update Silver and Gold, all in one run."""
    if args.ranges:
        _run_load_ranges(spark, args)
    _print_changes(
        refresh.refresh_lake(
            _read_message_stream(spark, args),
            Lake(spark, args.lake),
            _build_site(spark, args),
        )
    )


def _run_repair(spark: SparkSession, args: Namespace) -> None:
    """Repair type mismatches in partially parsed messages from Bronze or an archive."""
    lake = Lake(spark, args.lake)
    messages_df = (
        read_location(spark, args.archive, schemas.MESSAGES)
        if args.archive
        else lake["bronze_events"].read()
    )
    print(
        f"{repair_messages(messages_df.where('payload IS NOT NULL'), lake).count()} messages repaired"
    )


def _run_summarize(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the product and user-agent dimensions and the daily visitor sketches."""
    lake = Lake(spark, args.lake)
    read_table = partial(read_input, spark, args.lake)
    summaries.store_product_dim(read_table("product_catalog"), lake)
    summaries.store_user_agent_dim(read_table("bronze_events"), lake)
    summaries.store_visitor_sketches(read_table("bronze_events"), lake)


def _run_raw_report(spark: SparkSession, args: Namespace) -> None:
    """Compute and store revenue by country directly from archived messages, without ingesting them."""
    raw_df = read_location(spark, args.archive, schemas.MESSAGES)
    ranges_df = read_input(spark, args.lake, "ip_ranges")
    report_revenue_by_country(raw_df, ranges_df, Lake(spark, args.lake)).show()


def _build_target(args: Namespace) -> Target | None:
    if args.output or args.table or args.format:
        return Target(
            args.output,
            args.table,
            args.format or Target.file_format,
            dict(args.option),
        )
    return None


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a data directory or a lake. Preview the result or write it to any Spark data source."""
    query = QUERIES[args.name]
    if args.cutoff:
        if "cutoff" not in inspect.signature(query).parameters:
            raise SystemExit(f"{args.name} takes no cutoff")
        query = partial(query, cutoff=args.cutoff)
    if target := _build_target(args):
        target.write(query(spark, args.data), "errorifexists")
    else:
        query(spark, args.data).show(truncate=60)


def _run_unload(spark: SparkSession, args: Namespace) -> None:
    """Preview a stored table, or append the rows missing from a target warehouse or other Spark data source."""
    lake = Lake(spark, args.lake)
    release_name, _, table_name = args.name.rpartition("/")
    df = (
        Release(spark, lake.path(release_name)).read()[table_name]
        if release_name
        else lake[table_name].read()
    )
    if args.with_customers:
        df = with_customer_metadata(df, lake[customers.CUSTOMERS_TABLE].read())
    if target := _build_target(args):
        print(f"{deliver(df, target)} rows delivered")
    else:
        df.show(truncate=60)


def _run_status(spark: SparkSession, args: Namespace) -> None:
    """List each lake table's directories with their commit state: current, superseded or unfinished."""
    lake = Lake(spark, args.lake)
    for table_name in (*TABLE_LAYOUTS, GOLD):
        commits = CommitLog(spark, lake.path(table_name))
        states = {
            "current": commits.current(),
            "superseded": commits.superseded(),
            "unfinished": commits.unfinished(),
        }
        for state, directories in states.items():
            for directory in directories:
                print(table_name, state, commits.path(directory), sep="\t")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_topic_arguments(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--topic", help="a Kafka topic")
    source.add_argument(
        "--archive", help="a Parquet file or folder of archived messages"
    )
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="the most Kafka messages, or archive files, in one batch",
    )
    kafka = parser.add_argument_group("Kafka")
    kafka.add_argument("--brokers", default="localhost:9092")
    kafka.add_argument("--starting-offsets", default=KafkaTopic.starting_offsets)
    kafka.add_argument("--security-protocol", default=KafkaTopic.security_protocol)
    kafka.add_argument("--sasl-mechanism", default=KafkaTopic.sasl_mechanism)
    kafka.add_argument("--username")
    kafka.add_argument(
        "--password-file",
        type=Path,
        help="a local file, so that no process list shows the password",
    )


def _add_site_arguments(parser: ArgumentParser) -> None:
    site = parser.add_mutually_exclusive_group(required=True)
    site.add_argument(
        "--domain",
        action="append",
        help="a domain whose pages may be fetched; can be repeated",
    )
    site.add_argument(
        "--recording", help="recorded responses to use instead of the network"
    )
    parser.add_argument("--concurrency", type=int, default=LiveSite.concurrency)


def _add_target_arguments(parser: ArgumentParser) -> None:
    target = parser.add_mutually_exclusive_group()
    target.add_argument("--output", help="a folder")
    target.add_argument("--table", help="a table in Spark's catalog")
    parser.add_argument(
        "--format", help="a data source, such as csv, jdbc or a warehouse connector"
    )
    parser.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cartwake",
        description="Clickstream ingestion and analytics for online shops.",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        *,
        requires_lake: bool = True,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if requires_lake:
            subparser.add_argument(
                "--lake", required=True, help="the lake's root folder"
            )
        return subparser

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='the time between batches, such as "30 seconds"',
    )
    stream_parser.add_argument(
        "--deduplicate",
        action="store_true",
        help="ingest only the first copy of each payload",
    )
    _add_topic_arguments(stream_parser)

    add_command("export", _run_export)
    add_command("load-catalog", _run_load_catalog).add_argument(
        "source", help="a Parquet path, or table:NAME"
    )
    load_events_parser = add_command("load-events", _run_load_events)
    load_events_parser.add_argument(
        "source", help="Bronze events: a Parquet path, or table:NAME"
    )
    load_events_parser.add_argument(
        "--staged", metavar="LOCATION", help="events that still wait for their export"
    )
    load_ranges_parser = add_command("load-ranges", _run_load_ranges)
    load_ranges_parser.add_argument("ranges", help="the CSV file")
    add_command("load-agent-rules", _run_load_agent_rules).add_argument(
        "rules", type=Path, help="a local TOML file"
    )

    crawl_parser = add_command("crawl", _run_crawl)
    _add_site_arguments(crawl_parser)
    crawl_parser.add_argument(
        "--products-per-merge",
        type=int,
        help="save progress this often; live, 500 by default",
    )
    crawl_parser.add_argument(
        "--retry-nameless",
        action="store_true",
        help="retry failed products, not pending ones",
    )

    locate_parser = add_command("locate", _run_locate, requires_lake=False)
    for name in ("ranges", "addresses", "output"):
        locate_parser.add_argument(name)

    catch_up_parser = add_command("catch-up", _run_catch_up)
    catch_up_parser.add_argument(
        "--ranges", help="a range file to put into force first"
    )
    _add_topic_arguments(catch_up_parser)
    _add_site_arguments(catch_up_parser)
    for command_parser in (load_ranges_parser, locate_parser, catch_up_parser):
        command_parser.add_argument(
            "--dual-stack", action="store_true", help="the range file has IPv6 ranges"
        )

    for rebuild_parser in (
        add_command("silver", _run_silver),
        add_command("gold", _run_gold),
    ):
        for name in ("--bronze", "--catalog", "--ranges"):
            rebuild_parser.add_argument(
                name,
                metavar="LOCATION",
                help="read this instead of the lake's own table",
            )
    add_command("refresh", _run_refresh)
    add_command("repair", _run_repair).add_argument(
        "--archive", help="a Parquet file or folder of archived messages"
    )
    add_command("summarize", _run_summarize)
    add_command("raw-report", _run_raw_report).add_argument(
        "archive", help="a Parquet file or folder of archived messages"
    )

    query_parser = add_command("query", _query, requires_lake=False)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--data", required=True, help="a data folder, or a lake's root"
    )
    query_parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="models learn from before it",
    )
    _add_target_arguments(query_parser)

    unload_parser = add_command("unload", _run_unload)
    unload_parser.add_argument(
        "name", help="a table of the lake, such as user_agents or gold/sales_kpis"
    )
    unload_parser.add_argument(
        "--with-customers",
        action="store_true",
        help="add the metadata of each row's customer",
    )
    _add_target_arguments(unload_parser)

    add_command("status", _run_status)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("cartwake").setLevel(logging.INFO)
    with build_session(args.master, dict(args.conf)) as spark:
        args.run(spark, args)
