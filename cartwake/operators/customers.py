"""Build the customer dimension and join it to events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.operators.events import count_events
from cartwake.operators.joins import lookup_join, semi_join_on_keys
from cartwake.operators.orders import latest_orders
from cartwake.schemas import ORDER_KEY

_CONTACT_COLUMNS = ("email_address", "store_id")


def customer_dim(events: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Return one row per customer with activity metrics, latest e-mail address and store, and order count.

    If `only` is given, the result is restricted to the customers it contains.
    """
    customer_events = (
        events.where("customer IS NOT NULL")
        if only is None
        else semi_join_on_keys(events, only, ["customer"])
    )
    sort_key = F.struct("time_stamp", "event_id")
    timestamped_values = {
        name: F.when(F.isnotnull(name), F.struct(sort_key, name))
        for name in _CONTACT_COLUMNS
    }
    # Duplicates only affect the event count, so everything else is pre-aggregated per device before the shuffle.
    per_device = customer_events.groupBy("customer", "device_id").agg(
        F.min("time_stamp").alias("first_seen"),
        F.max("time_stamp").alias("last_seen"),
        *(F.max(value).alias(name) for name, value in timestamped_values.items()),
    )
    activity = (
        per_device.groupBy("customer")
        .agg(
            F.timestamp_seconds(F.min("first_seen")).alias("first_seen"),
            F.timestamp_seconds(F.max("last_seen")).alias("last_seen"),
            F.count("device_id").alias("devices"),
            *(F.max(name)[name].alias(name) for name in _CONTACT_COLUMNS),
        )
        .join(count_events(customer_events, "customer"), "customer")
        .select(
            "customer",
            "first_seen",
            "last_seen",
            "events",
            "devices",
            *_CONTACT_COLUMNS,
        )
    )
    orders = latest_orders(events).groupBy("customer").agg(F.count("*").alias("orders"))
    return activity.join(orders, "customer", "left").fillna({"orders": 0})


def affected_customers(events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return the customers in `new_events`, plus those whose orders these events may reassign to another customer."""
    updated_order_keys = (
        new_events.where("order_id IS NOT NULL").select(*ORDER_KEY).distinct()
    )
    order_versions = lookup_join(
        events.where("order_id IS NOT NULL"), updated_order_keys, ORDER_KEY, "left_semi"
    )
    return (
        new_events.select("customer")
        .union(order_versions.select("customer"))
        .dropna()
        .distinct()
    )


def with_customer_metadata(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `first_seen`, `last_seen` and the other `customer_dim` columns (as `customer_...`), null if unmatched."""
    renames = {
        name: f"customer_{name}" for name in ("events", "devices", "store_id", "orders")
    }
    metadata = customers.withColumnsRenamed(
        renames | {"email_address": "customer_email"}
    )
    return lookup_join(events, metadata, ["customer"])
