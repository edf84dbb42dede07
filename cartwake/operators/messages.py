"""Parse raw topic messages into events. All functions support batch and streaming input, and none shuffles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwake.functions.repair import repair_payload
from cartwake.operators.events import clean_events, typed_events
from cartwake.schemas import EVENT, EVENT_FIELDS, MESSAGE_KEY, PAGE_OPTION_FIELDS, TEXT

_CORRUPT_RECORD_COLUMN = "_refused_text"
_OFFSET_BITS = 48
_ESCAPED_ASCII = "\\u00"


def payload_text() -> Column:
    """Cast the binary payload to a string."""
    return F.col("payload").cast("string")


def _is_malformed() -> Column:
    """Check whether the payload is not a valid JSON object."""
    return F.json_object_keys(payload_text()).isNull()


def may_contain_field(field: str) -> Column:
    """Build a prefilter for `field` with no false negatives. A substring search is much cheaper than parsing."""
    return payload_text().contains(field) | payload_text().contains(_ESCAPED_ASCII)


def message_event_id() -> Column:
    """Pack the message's partition and offset into one integer. Supports up to 2^15 partitions of 2^48 messages."""
    return F.shiftleft("msg_partition", _OFFSET_BITS).bitwiseOR(F.col("msg_offset"))


def parse_events(
    messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Parse `fields` from each payload and add a `parse_status`. No message is dropped, and unknown keys are ignored.

    The status is `malformed` if the payload isn't a JSON object; all fields are then null. It is `partial`
    if a value in the requested fields had the wrong type and was set to null, and `ok` otherwise.
    """
    schema = StructType([EVENT[name] for name in fields]).add(
        _CORRUPT_RECORD_COLUMN, TEXT
    )
    parsed = F.from_json(
        payload_text(), schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )

    # Spark partially parses some malformed JSON as if it were a type mismatch, so revalidate corrupt records.
    def is_parseable(event: Column) -> Column:
        return event.isNotNull() & (
            event[_CORRUPT_RECORD_COLUMN].isNull() | ~_is_malformed()
        )

    all_fields_null = F.expr(" AND ".join(f"`{name}` IS NULL" for name in fields))
    status = (
        F.when(F.isnotnull(_CORRUPT_RECORD_COLUMN), "partial")
        .when(all_fields_null & _is_malformed(), "malformed")
        .otherwise("ok")
    )
    # Unlike a projection, a generator is never inlined into downstream filters, so each payload is parsed once.
    events = messages.select(
        "*", F.inline_outer(F.filter(F.array(parsed), is_parseable))
    )
    return events.withColumn("parse_status", status).drop(_CORRUPT_RECORD_COLUMN)


def parse_and_clean_messages(
    messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Parse and clean the requested `fields`, and return them with the message key."""
    return clean_events(parse_events(messages, fields).select(*MESSAGE_KEY, *fields))


def staged_events(messages: DataFrame) -> DataFrame:
    """Convert each message to a cleaned event with an `event_id`. The payload is kept only if not fully parsed."""
    staging_cols = {
        "event_id": message_event_id(),
        "payload": F.expr("if(parse_status = 'ok', NULL, payload)"),
    }
    return clean_events(parse_events(messages)).withColumns(staging_cols)


def parse_typed_events(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse messages into typed events with `time_stamp` and `fields`, dropping those without a valid timestamp."""
    return typed_events(parse_and_clean_messages(messages, ("time_stamp", *fields)))


def quarantine_records(rejected: DataFrame) -> DataFrame:
    """Build quarantine records (message key, payload and reason) from parsed messages that lack a valid timestamp."""
    reason = F.when(F.col("parse_status") == "malformed", "malformed").otherwise(
        "no_usable_time"
    )
    return rejected.select(*MESSAGE_KEY, "payload", reason.alias("reason"))


def recover_partial_messages(messages: DataFrame) -> DataFrame:
    """Repair partially parsed messages and return cleaned events with `recovered_values` and `lost_values` counts."""
    partial = parse_events(messages.select(*MESSAGE_KEY, "payload")).where(
        "parse_status = 'partial'"
    )
    repair = repair_payload(payload_text()).alias("repair")
    repaired = partial.select(
        *MESSAGE_KEY, F.struct("payload", *EVENT_FIELDS).alias("sent"), repair
    )
    # Reserializing JSON can change number formatting, so take string fields from the original message.
    fields = (
        (
            F.col("sent")[field.name].alias(field.name)
            if field.dataType == TEXT
            else field.name
        )
        for field in EVENT
    )
    events = parse_events(repaired.withColumn("payload", F.col("repair.text")))
    count_cols = ("repair.recovered_values", "repair.lost_values")
    return clean_events(
        events.select(*MESSAGE_KEY, "sent.payload", *count_cols, *fields)
    )


def sparse_json() -> Column:
    """Serialize a cleaned event to `record_json`, omitting null fields."""
    return F.to_json(F.struct(*EVENT_FIELDS), {"ignoreNullFields": "true"}).alias(
        "record_json"
    )


def sparse_records(cleaned: DataFrame) -> DataFrame:
    """Serialize each cleaned message to JSON without null fields, and count its non-null fields."""
    non_null_count = " + ".join(f"int(`{name}` IS NOT NULL)" for name in EVENT_FIELDS)
    return cleaned.select(
        *MESSAGE_KEY, sparse_json(), F.expr(non_null_count).alias("field_count")
    )


def page_option_rows(cleaned: DataFrame) -> DataFrame:
    """Flatten page options to one row each, with warehouse-compatible column names."""
    options = cleaned.select(
        *MESSAGE_KEY, F.posexplode("option").alias("option_pos", "choice")
    )
    fields = (
        f"choice.`{name}` AS {name.lower().replace(' ', '_')}"
        for name in PAGE_OPTION_FIELDS
    )
    return options.selectExpr(*MESSAGE_KEY, "option_pos", *fields)


def cart_item_rows(cleaned: DataFrame) -> DataFrame:
    """Explode carts to one row per item, leaving each item's options nested."""
    items = cleaned.select(
        *MESSAGE_KEY, F.posexplode("cart_products").alias("item_pos", "item")
    )
    return items.select(
        *MESSAGE_KEY,
        "item_pos",
        "item.product_id",
        "item.amount",
        "item.price",
        "item.currency",
        "item.option",
    )
