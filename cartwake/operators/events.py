"""Transform stored events into cleaned, typed events.

Replaying a batch duplicates whole rows, so an `event_id` can appear more than once in Bronze. Deduplication
requires a shuffle, so `prepare_events` skips it: most operators take a minimum or maximum, which duplicates
don't affect. The others call `count_events` or `deduplicate_events` on only the rows and columns they need.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions.bits import (
    bitmap_bit_offset,
    bitmap_word_agg,
    bitmap_word_index,
)
from cartwake.functions.cleaning import drop_empty_values_sql, non_empty_elements_sql
from cartwake.functions.text import to_integer
from cartwake.functions.time import is_valid_epoch, utc_day, parse_local_timestamp
from cartwake.operators.joins import Dimension
from cartwake.operators.pruning import build_range_filter
from cartwake.schemas import EVENT_FIELDS
from cartwake.session import materialize

# Customer identifiers in order of precedence, from most to least stable.
CUSTOMER_FIELDS = ("user_id_db", "email_address", "device_id")

_EVENT_ID_BLOCK_SIZE = 2**24

# Estimated size of one bitmap word's entry in a join hash table.
_WORD_BYTES = 128


def clean_events(events: DataFrame) -> DataFrame:
    """Remove empty values from event fields and count the remaining `cart_items`. Other columns are unchanged."""
    columns = []
    for field in events.schema:
        name = f"`{field.name}`"
        columns.append(
            f"{drop_empty_values_sql(name, field.dataType)} AS {name}"
            if field.name in EVENT_FIELDS
            else name
        )
        if field.name == "cart_products":
            # Count on the raw array so that `has_cart` doesn't have to build the cleaned cart.
            columns.append(
                f"coalesce(array_size({non_empty_elements_sql(name, field.dataType)}), 0) AS cart_items"
            )
    return events.selectExpr(*columns)


def has_valid_timestamp() -> Column:
    """Return whether an event has a valid timestamp. Events without one are quarantined."""
    return is_valid_epoch(F.col("time_stamp"))


def has_cart() -> Column:
    """Return whether a cleaned event has a non-empty cart."""
    return F.expr("cart_items > 0")


def is_order() -> Column:
    """Return whether a cleaned event places or updates an order."""
    return F.isnotnull("order_id") & has_cart()


def is_view() -> Column:
    """Return whether a typed event is a product view, meaning it has a product id and no cart."""
    return F.isnotnull("product_id") & ~has_cart()


def with_typed_columns(cleaned: DataFrame) -> DataFrame:
    """Add typed columns to cleaned events, skipping those whose source fields are missing.

    Adds `event_time` and `event_day` (both null for invalid timestamps), `local_clock` and `customer`.
    The root `product_id` is cast to an integer, and its original value is kept in `product_id_text`.
    """
    input_columns = set(cleaned.columns)
    epoch_seconds = F.when(has_valid_timestamp(), F.col("time_stamp"))
    typed_columns = {
        "event_time": F.timestamp_seconds(epoch_seconds),
        "event_day": utc_day(epoch_seconds),
    }
    if "local_time" in input_columns:
        typed_columns["local_clock"] = parse_local_timestamp(F.col("local_time"))
    if input_columns.issuperset(CUSTOMER_FIELDS):
        typed_columns["customer"] = F.coalesce(*CUSTOMER_FIELDS)
    if "product_id" in input_columns:
        typed_columns |= {
            "product_id": to_integer("product_id"),
            "product_id_text": F.col("product_id"),
        }
    return cleaned.withColumns(typed_columns)


def typed_events(cleaned: DataFrame) -> DataFrame:
    """Filter cleaned events to those with a valid timestamp and apply `with_typed_columns`."""
    return with_typed_columns(cleaned.where(has_valid_timestamp()))


def prepare_events(bronze: DataFrame) -> DataFrame:
    """Build the input for all analytics: cleaned, typed events with a valid timestamp, including duplicates."""
    return typed_events(clean_events(bronze))


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct rows of `event_id` and `columns`. Partial aggregation reduces duplicates before the shuffle."""
    return events.select("event_id", *columns).distinct()


def count_events(events: DataFrame, *keys: str) -> DataFrame:
    """Compute the exact number of distinct `events` per group."""
    bitmaps = events.groupBy(*keys, bitmap_word_index("event_id")).agg(
        bitmap_word_agg("event_id").alias("bits")
    )
    return bitmaps.groupBy(*keys).agg(
        F.coalesce(F.sum(F.bit_count("bits")), F.lit(0)).alias("events")
    )


def count_events_and_devices(events: DataFrame, *keys: str) -> DataFrame:
    """Count distinct `events` and distinct non-null `devices` per group."""
    per_device = count_events(events, *keys, "device_id")
    return per_device.groupBy(*keys).agg(
        F.sum("events").alias("events"), F.count("device_id").alias("devices")
    )


def exclude_existing_events(events: DataFrame, existing: DataFrame) -> DataFrame:
    """Anti-join `events` against `existing` on `event_id`, shuffling only the nearby id ranges of `existing`.

    The ids are first compared as bitmaps. Events are then joined to the bitmap of existing ids or of new ids,
    whichever is smaller, so full event rows are shuffled only if both are too large to broadcast.
    """
    word_index = bitmap_word_index("event_id").alias("_word")
    candidates = existing.where(
        build_range_filter(events, "event_id", block=_EVENT_ID_BLOCK_SIZE)
    )
    incoming_bitmap = events.groupBy(word_index).agg(
        bitmap_word_agg("event_id").alias("_offered")
    )
    existing_bitmap = candidates.groupBy(word_index).agg(
        bitmap_word_agg("event_id").alias("_taken")
    )
    joined = incoming_bitmap.join(existing_bitmap, "_word", "left").fillna(
        {"_taken": 0}
    )
    bitmaps = materialize(
        joined.selectExpr(
            "_word", "_offered & _taken AS _known", "_offered & ~_taken AS _new"
        )
    )

    counts = (
        bitmaps.selectExpr(
            "count_if(_known <> 0) AS _known", "count_if(_new <> 0) AS _new"
        )
        .first()
        .asDict()
    )
    smaller_side = min(counts, key=counts.get)
    lookup = Dimension(
        bitmaps.select("_word", smaller_side).where(F.col(smaller_side) != 0),
        "_word",
        counts[smaller_side] * _WORD_BYTES,
    )
    in_lookup = F.bit_get(smaller_side, bitmap_bit_offset("event_id")).eqNullSafe(1)
    is_new = in_lookup | F.isnull("event_id") if smaller_side == "_new" else ~in_lookup
    return (
        lookup.attach(events.select("*", word_index))
        .where(is_new)
        .drop("_word", smaller_side)
    )
