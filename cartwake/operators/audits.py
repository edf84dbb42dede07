"""Audits for issues the jobs silently tolerate: missing offsets, duplicates, schema drift and unmatched lookups."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from cartwake.functions.bits import (
    MAX_BIT_POSITION,
    bitmap_bit_offset,
    bitmap_word_agg,
    bitmap_word_index,
)
from cartwake.functions.text import literal_map
from cartwake.functions.time import HOUR
from cartwake.operators.agents import UNKNOWN
from cartwake.operators.catalog import product_mentions
from cartwake.operators.events import (
    clean_events,
    count_events,
    has_valid_timestamp,
    is_order,
)
from cartwake.operators.messages import parse_events, payload_text
from cartwake.schemas import EVENT, EVENT_FIELDS, ORDER_KEY

# Maps the first character of a JSON value to its type, after strings have been prefixed with `s`.
_JSON_TYPES = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}
_JSON_STRING = r"""(?s)(")((?:[^"\\]++|\\.)*+")|(')((?:[^'\\]++|\\.)*+')"""


def ingest_counts(staged: DataFrame) -> DataFrame:
    """Count rows, replayed rows, distinct products and distinct user agents per staged batch."""
    cleaned = clean_events(staged)
    row_counts = (
        cleaned.groupBy("batch_id", "event_id", "user_agent")
        .count()
        .groupBy("batch_id")
        .agg(
            F.sum("count").alias("staged_rows"),
            F.count("*").alias("events"),
            F.count("user_agent").alias("agent_events"),
            F.count_distinct("user_agent").alias("agents"),
        )
    )
    product_counts = (
        product_mentions(cleaned, "batch_id")
        .groupBy("batch_id")
        .agg(F.count_distinct("product_id").alias("n"))
    )
    return row_counts.join(product_counts, "batch_id", "left").selectExpr(
        "batch_id",
        "staged_rows",
        "events",
        "staged_rows - events AS replayed_rows",
        "coalesce(n, 0) AS products",
        "agent_events",
        "agents",
    )


def topic_health(messages: DataFrame, late_threshold_seconds: int = HOUR) -> DataFrame:
    """Report missing offsets, parse failures and late arrivals per topic partition.

    Sorting to find gaps would put an entire topic partition in one task. Instead, offsets are packed into
    64-bit bitmap words, and a contiguous run starts at each set bit whose preceding bit is unset. The highest
    bit of each word is also passed to the next word as its `carry`.
    """
    lag = F.when(
        has_valid_timestamp(), F.unix_seconds("msg_time") - F.col("time_stamp")
    )
    offsets = parse_events(messages).select(
        "msg_partition",
        bitmap_word_index("msg_offset").alias("word"),
        "msg_offset",
        "parse_status",
        lag.alias("lag"),
    )
    carry_bits = messages.where(
        bitmap_bit_offset("msg_offset") == MAX_BIT_POSITION
    ).select(
        "msg_partition",
        (bitmap_word_index("msg_offset") + 1).alias("word"),
        F.lit(1).alias("carry"),
    )
    bitmap_words = (
        offsets.unionByName(carry_bits, allowMissingColumns=True)
        .groupBy("msg_partition", "word")
        .agg(
            bitmap_word_agg("msg_offset").alias("bits"),
            F.expr("coalesce(max(carry), 0) AS carry"),
            F.count("msg_offset").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.expr("count_if(parse_status = 'malformed') AS malformed"),
            F.expr("count_if(parse_status = 'partial') AS partial"),
            F.count_if(F.col("lag") > late_threshold_seconds).alias("late_messages"),
            F.max("lag").alias("lag"),
        )
    )
    return bitmap_words.groupBy("msg_partition").agg(
        F.sum("messages").alias("messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.expr(
            "max(last_offset) - min(first_offset) - (sum(bit_count(bits)) - 1) AS missing_offsets"
        ),
        F.expr("sum(bit_count(bits & ~(shiftleft(bits, 1) | carry))) - 1 AS gaps"),
        *(
            F.sum(name).alias(name)
            for name in ("malformed", "partial", "late_messages")
        ),
        F.max("lag").alias("max_lag_seconds"),
    )


def _top_level_entries() -> Column:
    """Return the payload's top-level keys and raw values, with every key and string prefixed with `s`."""
    # Without the prefix, the string "1" and the number 1 are indistinguishable once parsed as strings.
    prefixed_json = F.regexp_replace(payload_text(), _JSON_STRING, "$1$3s$2$4")
    return F.map_entries(F.from_json(prefixed_json, "map<string,string>"))


def _bitmask(conditions: Iterable[str]) -> Column:
    """Encode the results of up to 63 SQL conditions as an integer bitmask."""
    return F.expr(
        " | ".join(
            f"if({condition}, {1 << bit}L, 0L)"
            for bit, condition in enumerate(conditions)
        )
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages and values lost during parsing, per API version, top-level key and JSON type."""
    non_null_mask = _bitmask(f"`{name}` IS NOT NULL" for name in EVENT_FIELDS)
    json_types = literal_map(_JSON_TYPES)
    json_type = F.when(F.isnull("value"), "null").otherwise(
        F.coalesce(json_types[F.col("value")], F.lit("number"))
    )
    shape = "transform(entries, entry -> struct(entry.key AS key, left(entry.value, 1) AS value)) AS shape"
    later_keys = "slice(shape.key, place + 2, size(shape))"
    last_entry_per_key = (
        f"filter(shape, (entry, place) -> NOT array_contains({later_keys}, entry.key))"
    )
    field_position = F.array_position(
        F.lit([f"s{name}" for name in EVENT_FIELDS]), F.col("key")
    ).cast("int")
    is_parsed = F.when(
        field_position > 0, F.bit_get("filled", field_position - 1) == 1
    ).otherwise(False)
    is_lost = F.isnotnull("value") & ~is_parsed
    # There are few distinct payload shapes, so aggregate by shape before exploding to one row per key.
    return (
        parse_events(messages)
        .where("parse_status <> 'malformed'")
        .select(
            "api_version",
            non_null_mask.alias("filled"),
            _top_level_entries().alias("entries"),
        )
        .groupBy("api_version", "filled", F.expr(shape))
        .count()
        .selectExpr("api_version", "filled", "count", f"inline({last_entry_per_key})")
        .groupBy(
            "api_version",
            F.expr("substring(key, 2) AS json_key"),
            json_type.alias("json_type"),
        )
        .agg(
            F.sum("count").alias("messages"),
            F.sum(F.when(is_lost, F.col("count")).otherwise(0)).alias("lost_values"),
        )
        .withColumn("is_declared", F.col("json_key").isin(*EVENT_FIELDS))
        .select(
            "api_version",
            "json_key",
            "json_type",
            "is_declared",
            "messages",
            "lost_values",
        )
    )


def _is_blank_sql(field: StructField) -> str:
    match field.dataType:
        case StringType():
            return f"`{field.name}` = ''"
        case ArrayType():
            return f"array_size(`{field.name}`) = 0"
        case _:
            return "false"


def field_profile(bronze: DataFrame) -> DataFrame:
    """Count null, empty and populated values per event type and top-level field, before any cleaning.

    Each event is reduced to two bitmasks, so only distinct masks are exploded to one row per field.
    """
    null_mask = _bitmask(f"`{name}` IS NULL" for name in EVENT_FIELDS)
    blank_mask = _bitmask(map(_is_blank_sql, EVENT))
    return (
        count_events(
            bronze.withColumns({"nulls": null_mask, "blanks": blank_mask}),
            "collection",
            "nulls",
            "blanks",
        )
        .select("*", F.posexplode(F.lit(list(EVENT_FIELDS))).alias("bit", "field_name"))
        .groupBy("collection", "field_name")
        .agg(
            F.sum("events").alias("events"),
            F.expr("sum(events * bit_get(nulls, bit)) AS null_values"),
            F.expr("sum(events * bit_get(blanks, bit)) AS empty_values"),
        )
        .withColumn("filled_values", F.expr("events - null_values - empty_values"))
    )


def enrichment_coverage(enriched: DataFrame) -> DataFrame:
    """Compute daily match counts and rates for the product, user agent and IP lookups, ignoring null lookup keys."""
    lookups = {
        "product": ("product_id", "product_name IS NOT NULL"),
        "agent": ("user_agent", f"browser_family <> '{UNKNOWN}'"),
        "address": ("ip", "country IS NOT NULL"),
    }
    match_flags = {
        name: F.when(F.isnotnull(key), F.expr(condition))
        for name, (key, condition) in lookups.items()
    }
    return (
        count_events(enriched.withColumns(match_flags), "event_day", *lookups)
        .unpivot(["event_day", "events"], list(lookups), "lookup", "is_matched")
        .where("is_matched IS NOT NULL")
        .groupBy("event_day", "lookup")
        .agg(
            F.sum("events").alias("events"),
            F.expr("sum(if(is_matched, events, 0)) AS matched"),
        )
        .withColumn("coverage", F.expr("matched / events"))
    )


def order_restatements(events: DataFrame) -> DataFrame:
    """Count each store's orders, resent orders, and orders whose final cart or date differs from the original."""
    sort_key = F.struct("time_stamp", "event_id")
    checks = {
        "resent": F.min("event_id") != F.max("event_id"),
        "changed_cart": F.min_by("cart_products", sort_key)
        != F.max_by("cart_products", sort_key),
        "changed_day": F.min("event_day") != F.max("event_day"),
    }
    return (
        events.where(is_order())
        .groupBy(*ORDER_KEY)
        .agg(*(check.alias(name) for name, check in checks.items()))
        .groupBy("store_id")
        .agg(
            F.count("*").alias("orders"),
            *(F.count_if(name).alias(name) for name in checks),
        )
    )
