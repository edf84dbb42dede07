"""Type coercion for message values that don't match the declared schema.

This requires the JSON type of every nested value, which Spark's parser discards. It therefore runs in a
Python UDF, only on the few messages that were partially parsed.
"""

import json
import re
import sys
from collections import Counter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    StringType,
    StructType,
)

from cartwake.functions.text import WHITESPACE
from cartwake.schemas import EVENT

# The tracker may send a campaign name in these boolean fields, which is treated as true.
UTM_FIELDS = ("utm_source", "utm_medium")

# Timestamps at or above this value are in epoch milliseconds.
EPOCH_MILLIS_THRESHOLD = 10**12

_INTEGER_PATTERN = re.compile("([+-]?)0*([0-9]{1,19})")
_INT32_RANGE = range(-(2**31), 2**31)


def _coerce_int(value: object, field_name: str) -> int | None:
    if isinstance(value, str) and (
        int_match := _INTEGER_PATTERN.fullmatch(value.strip(WHITESPACE))
    ):
        value = int(int_match[1] + int_match[2])
    if type(value) not in (int, float) or not value.is_integer():
        return None
    number = (
        int(value) // 1000
        if field_name == "time_stamp" and value >= EPOCH_MILLIS_THRESHOLD
        else int(value)
    )
    return number if number in _INT32_RANGE else None


def _coerce_bool(value: object, field_name: str) -> bool | None:
    if not isinstance(value, str):
        return None
    return {"true": True, "false": False}.get(value, field_name in UTM_FIELDS or None)


def coerce_to_type(
    value: object, data_type: DataType, field_name: str, counts: Counter
) -> object:
    """Coerce a JSON value to `data_type`, recording each non-empty mismatch in `counts` as `recovered` or `lost`."""
    match data_type, value:
        case (StringType(), _) | (_, None) | (BooleanType(), bool()):
            return value
        case _, "":
            return None
        case IntegerType(), int() if type(value) is int and value in _INT32_RANGE:
            return value
        case StructType(), dict():
            return {
                field.name: coerce_to_type(
                    value.get(field.name), field.dataType, field.name, counts
                )
                for field in data_type
            }
        case ArrayType(), list():
            return [
                coerce_to_type(element, data_type.elementType, field_name, counts)
                for element in value
            ]
        case ArrayType(), dict():
            coerced = [coerce_to_type(value, data_type.elementType, field_name, counts)]
        case IntegerType(), _:
            coerced = _coerce_int(value, field_name)
        case BooleanType(), _:
            coerced = _coerce_bool(value, field_name)
        case _:
            coerced = None
    counts["lost" if coerced is None else "recovered"] += 1
    return coerced


def _repair_event(text: str | None) -> dict:
    counts = Counter()
    event = coerce_to_type(json.loads(text or "{}"), EVENT, "", counts)
    return {
        "text": json.dumps(event),
        "recovered_values": counts["recovered"],
        "lost_values": counts["lost"],
    }


def _repair_events(texts: pa.Array) -> pa.Array:
    result_type = pa.struct(
        {"text": pa.string(), "recovered_values": pa.int32(), "lost_values": pa.int32()}
    )
    return pa.array(map(_repair_event, texts.to_pylist()), result_type)


def repair_payload(text: Column) -> Column:
    """Return a struct of an event's repaired JSON `text` and its `recovered_values` and `lost_values` counts."""
    # Normalize non-standard syntax that Spark accepts, such as single quotes, to strict JSON.
    strict_json = F.get_json_object(text, "$")
    return F.arrow_udf(
        _repair_events, "struct<text string, recovered_values int, lost_values int>"
    )(strict_json)


# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
