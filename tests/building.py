"""Build small test inputs from plain dicts. Omitted fields default to null."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwake import schemas
from cartwake.operators.events import prepare_events
from cartwake.sources.datasets import INPUT_SCHEMAS, get_input_path

# Monday, 1 January 2024, 00:00 UTC.
NEW_YEAR_EPOCH = 1_704_067_200

type Rows = Iterable[Mapping | tuple]


def make_arrow_table(rows: Rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Rows, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_data_folder(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write the input tables as Parquet and return the directory path. Inputs not in `tables` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema),
            get_input_path(str(data_dir), name),
        )
    return str(data_dir)


def item(
    product_id: int | None = 1,
    price: str | None = "10.00",
    amount: int | None = 1,
    **fields,
) -> dict:
    return {"product_id": product_id, "price": price, "amount": amount, **fields}


def order(order_id: int, *items: dict, **fields) -> dict:
    return {
        "store_id": "1",
        "order_id": order_id,
        "currency": "EUR",
        "cart_products": list(items),
        **fields,
    }


def numbered(events: Iterable[dict]) -> list[dict]:
    """Add a sequential `event_id` (starting at 1) and a default `time_stamp` to events that omit them."""
    return [
        {"event_id": event_id, "time_stamp": NEW_YEAR_EPOCH, **event}
        for event_id, event in enumerate(events, 1)
    ]


def bronze(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return make_df(spark, numbered(events), schemas.BRONZE)


def timed(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return prepare_events(bronze(spark, events))


def make_message(
    offset: int,
    payload: dict | str | bytes | None,
    partition: int = 0,
    arrival_time: float = NEW_YEAR_EPOCH,
) -> dict:
    serialized = (
        json.dumps(payload, ensure_ascii=False)
        if isinstance(payload, dict)
        else payload
    )
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": datetime.fromtimestamp(arrival_time, UTC),
        "payload": serialized.encode() if isinstance(serialized, str) else serialized,
    }


def topic(
    spark: SparkSession,
    payloads: Iterable[dict | str | bytes | None],
    first_offset: int = 0,
) -> DataFrame:
    return make_df(
        spark,
        (make_message(*pair) for pair in enumerate(payloads, first_offset)),
        schemas.MESSAGES,
    )


@contextmanager
def stopped_at(owner: object, step: str) -> Iterator[None]:
    """Patch the method or function `step` of `owner` to raise `InterruptedError`, and assert that the block raises it."""
    with (
        mock.patch.object(owner, step, side_effect=InterruptedError),
        pytest.raises(InterruptedError),
    ):
        yield
