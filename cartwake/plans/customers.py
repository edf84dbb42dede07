"""Incrementally update the customer table as events are merged into Silver."""

import logging

from pyspark.sql import DataFrame

from cartwake import schemas
from cartwake.operators.customers import (
    affected_customers,
    customer_dim,
    with_customer_metadata,
)
from cartwake.operators.events import prepare_events
from cartwake.operators.joins import semi_join_on_keys
from cartwake.plans.silver import BRONZE, SILVER
from cartwake.session import materialize
from cartwake.sources.lake import Lake
from cartwake.sources.table import SourceOffset

log = logging.getLogger(__name__)

CUSTOMERS_TABLE = "customers"


def update_customers(
    lake: Lake, new_events: DataFrame, offset: SourceOffset | None = None
) -> int:
    """Upsert customers for Bronze events already merged into Silver, and return the number inserted or updated.

    Affected customers are recomputed from Silver, so the update is idempotent.
    If the customer table does not exist, it is built from all of Silver.
    """
    table = lake[CUSTOMERS_TABLE]
    silver = lake[SILVER].read()
    if not table.exists():
        return table.replace(customer_dim(silver), offset)
    affected = materialize(
        affected_customers(silver, prepare_events(new_events.to(schemas.BRONZE)))
    )
    existing = semi_join_on_keys(table.read(), affected, ["customer"])
    changed_count = table.upsert(
        customer_dim(silver, only=affected).subtract(existing), offset
    )
    table.compact()
    log.info("%d customers added or changed", changed_count)
    return changed_count


def update_from_new_exports(lake: Lake) -> int:
    """Run `update_customers` on unprocessed exports. Exports not yet merged into Silver are reprocessed later."""
    silver_offset = SourceOffset(BRONZE, lake[SILVER].position(BRONZE))
    new_events, _ = lake[BRONZE].read_since(lake[CUSTOMERS_TABLE].position(BRONZE))
    return (
        0 if new_events is None else update_customers(lake, new_events, silver_offset)
    )


def silver_with_customers(lake: Lake) -> DataFrame:
    """Join stored customer metadata to Silver events at read time, so historical events also reflect it."""
    return with_customer_metadata(lake[SILVER].read(), lake[CUSTOMERS_TABLE].read())
