"""Queries over raw topic messages and staged batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.operators import audits, catalog
from cartwake.operators.events import clean_events
from cartwake.operators.messages import (
    cart_item_rows,
    parse_and_clean_messages,
    may_contain_field,
    page_option_rows,
    parse_events,
    sparse_records,
)
from cartwake.plans.export import export_staging
from cartwake.queries import inputs
from cartwake.queries.shared_sql import (
    EVENT_COLUMNS,
    MESSAGES,
    PARSED,
    RECORD_JSON,
    clean_events_sql,
    mentions_sql,
)
from cartwake.schemas import EVENT_FIELDS, MESSAGE_KEY, PAGE_OPTION_FIELDS, STAGED
from cartwake.sources.datasets import read_input
from cartwake.sources.lake import Lake


def _parse_and_clean_field(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    return parse_and_clean_messages(
        inputs.messages(spark, data_dir).where(may_contain_field(field)), [field]
    )


def event_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into 31 typed fields, with a status indicating full, partial or failed parsing."""
    return parse_events(inputs.messages(spark, data_dir)).select(
        *MESSAGE_KEY, "parse_status", *EVENT_FIELDS
    )


EVENT_PARSE_SQL = f"WITH {PARSED} SELECT msg_partition, msg_offset, parse_status, {EVENT_COLUMNS} FROM parsed"


def event_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each message to a sparse JSON record for warehouse loading, omitting empty values."""
    return sparse_records(parse_and_clean_messages(inputs.messages(spark, data_dir)))


EVENT_CLEAN_SQL = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset, {RECORD_JSON}, len(json_keys(record_json))::INTEGER AS field_count FROM messages"""


def option_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each message's non-empty page options into flat rows."""
    return page_option_rows(_parse_and_clean_field(spark, data_dir, "option"))


OPTION_PRUNE_SQL = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset, option_pos,
       {", ".join(f'o."{name}" AS {name.lower().replace(" ", "_")}' for name in PAGE_OPTION_FIELDS)}
FROM (SELECT *, unnest("option") AS o, unnest(range(len("option")))::INTEGER AS option_pos FROM messages)"""


def cart_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each message's non-empty cart items into rows with their cleaned options."""
    return cart_item_rows(_parse_and_clean_field(spark, data_dir, "cart_products"))


CART_PRUNE_SQL = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset, item_pos, i.product_id, i.amount, i.price, i.currency, i."option"
FROM (SELECT *, unnest(cart_products) AS i, unnest(range(len(cart_products)))::INTEGER AS item_pos FROM messages)"""


def product_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the products referenced by each message, with the page URL."""
    events = parse_and_clean_messages(
        inputs.messages(spark, data_dir), catalog.MENTION_FIELDS
    )
    return catalog.product_mentions(events, *MESSAGE_KEY)


PRODUCT_REFS_SQL = (
    f"WITH {MESSAGES} {mentions_sql('messages', 'msg_partition, msg_offset')}"
)


def product_last_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the product log from staging, keeping the latest URL per batch and product."""
    return catalog.product_log(
        clean_events(read_input(spark, data_dir, "staged_events"))
    )


_STAGED_MENTIONS = f"staged AS ({clean_events_sql('staged_events')}), mentioned AS ({mentions_sql('staged', 'batch_id, event_id')})"

PRODUCT_LAST_URL_SQL = f"""
WITH {_STAGED_MENTIONS}
SELECT batch_id, product_id, arg_max(current_url, event_id) AS current_url, false AS is_crawl
FROM mentioned GROUP BY batch_id, product_id"""


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each staged batch by counting rows, replayed rows, products and user agents."""
    return audits.ingest_counts(read_input(spark, data_dir, "staged_events"))


INGEST_COUNTS_SQL = f"""
WITH {_STAGED_MENTIONS}
SELECT batch_id, count(*) AS staged_rows, count(DISTINCT event_id) AS events, staged_rows - events AS replayed_rows,
       (SELECT count(DISTINCT product_id) FROM mentioned m WHERE m.batch_id = s.batch_id) AS products,
       count(DISTINCT event_id) FILTER (user_agent IS NOT NULL) AS agent_events, count(DISTINCT user_agent) AS agents
FROM staged s GROUP BY batch_id"""


def bronze_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all staged batches to Bronze, clearing staging, and count the exported rows per batch."""
    lake = Lake.scratch(spark)
    lake["staged_events"].append(read_input(spark, data_dir, "staged_events"))
    lake["bronze_events"].create(STAGED)
    export_staging(lake)
    event_id_bounds = (
        F.min("event_id").alias("first_event_id"),
        F.max("event_id").alias("last_event_id"),
    )
    return (
        lake["bronze_events"]
        .read()
        .groupBy("batch_id")
        .agg(F.count("*").alias("exported_rows"), *event_id_bounds)
    )


BRONZE_EXPORT_SQL = """
SELECT batch_id, count(*) AS exported_rows, min(event_id) AS first_event_id, max(event_id) AS last_event_id
FROM staged_events GROUP BY batch_id"""


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, malformed messages and late arrivals per topic partition."""
    return audits.topic_health(inputs.messages(spark, data_dir))


TOPIC_HEALTH_SQL = f"""
WITH {PARSED}
SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS gaps,
       count(*) FILTER (parse_status = 'malformed') AS malformed, count(*) FILTER (parse_status = 'partial') AS partial,
       count(*) FILTER (delay > 3600) AS late_messages, max(delay) AS max_lag_seconds
FROM (SELECT *, msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS skipped,
             CASE WHEN time_stamp > 0 THEN floor(epoch(msg_time))::BIGINT - time_stamp END AS delay
      FROM parsed)
GROUP BY msg_partition"""


def schema_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the topic's JSON keys and types, counting values that the declared schema drops or parses as null."""
    return audits.schema_drift(inputs.messages(spark, data_dir))


SCHEMA_DRIFT_AUDIT_SQL = f"""
WITH {PARSED},
members AS (
    SELECT api_version, doc, unnest(list_distinct(json_keys(doc))) AS json_key,
           [{", ".join(f'''if("{name}" IS NULL, NULL, '{name}')''' for name in EVENT_FIELDS)}] AS filled
    FROM parsed),
typed AS (SELECT *, json_type(doc, '/' || replace(replace(json_key, '~', '~0'), '/', '~1')) AS kind FROM members)
SELECT api_version, json_key,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       json_key IN {EVENT_FIELDS} AS is_declared, count(*) AS messages,
       count(*) FILTER (kind <> 'NULL' AND NOT list_contains(filled, json_key)) AS lost_values
FROM typed GROUP BY ALL"""
