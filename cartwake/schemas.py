"""Explicit schemas for tracker events and all input tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def _build_struct(fields: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# These fields and `_build_event_fields` define the tracker's wire format: its JSON keys, in serialization order.
PAGE_OPTION_FIELDS = (
    "Kollektion",
    "alloy",
    "category id",
    "diamond",
    "finish",
    "kollektion_id",
    "option_id",
    "option_label",
    "pearlcolor",
    "price",
    "quality",
    "quality_label",
    "shapediamond",
    "stone",
    "value_id",
    "value_label",
)


def _build_event_fields(int_type: DataType) -> dict[str, DataType]:
    item_option = _build_struct(
        {
            "option_id": int_type,
            "option_label": TEXT,
            "value_id": int_type,
            "value_label": TEXT,
        }
    )
    cart_item = _build_struct(
        {
            "amount": int_type,
            "currency": TEXT,
            "option": ArrayType(item_option),
            "price": TEXT,
            "product_id": int_type,
        }
    )
    return {
        "api_version": TEXT,
        "cart_products": ArrayType(cart_item),
        "cat_id": TEXT,
        "collect_id": TEXT,
        "collection": TEXT,
        "currency": TEXT,
        "current_url": TEXT,
        "device_id": TEXT,
        "email_address": TEXT,
        "ip": TEXT,
        "is_paypal": FLAG,
        "key_search": TEXT,
        "local_time": TEXT,
        "option": ArrayType(_build_struct(dict.fromkeys(PAGE_OPTION_FIELDS, TEXT))),
        "order_id": int_type,
        "price": TEXT,
        "product_id": TEXT,
        "recommendation": FLAG,
        "recommendation_clicked_position": int_type,
        "recommendation_product_id": TEXT,
        "recommendation_product_position": TEXT,
        "referrer_url": TEXT,
        "resolution": TEXT,
        "show_recommendation": TEXT,
        "store_id": TEXT,
        "time_stamp": int_type,
        "user_agent": TEXT,
        "user_id_db": TEXT,
        "utm_medium": FLAG,
        "utm_source": FLAG,
        "viewing_product_id": TEXT,
    }


# The wire format uses 32-bit integers, so millisecond timestamps are rejected. Stored tables use 64-bit integers.
EVENT = _build_struct(_build_event_fields(INT))
EVENT_FIELDS = tuple(EVENT.fieldNames())

# Unique keys for messages, orders and daily revenue rows.
MESSAGE_KEY = ("msg_partition", "msg_offset")
ORDER_KEY = ("store_id", "order_id")
DAILY_KEY = ("order_day", "currency")

MESSAGES = _build_struct(
    {
        "msg_partition": LONG,
        "msg_offset": LONG,
        "msg_time": TimestampType(),
        "payload": BinaryType(),
    }
)

BRONZE = _build_struct({"event_id": LONG, **_build_event_fields(LONG)})
STAGED = _build_struct(
    {"event_id": LONG, "batch_id": LONG, **_build_event_fields(LONG)}
)

_PRODUCT_FIELDS = {
    "product_id": LONG,
    "current_url": TEXT,
    "is_crawl": FLAG,
    "product_name": TEXT,
}
CATALOG = _build_struct(_PRODUCT_FIELDS)
TRACKED_CATALOG = _build_struct(
    {
        **_PRODUCT_FIELDS,
        "is_new": FLAG,
        "last_mention": _build_struct(dict.fromkeys(MESSAGE_KEY, LONG)),
    }
)
CRAWL_RESULTS = _build_struct(
    {"product_id": LONG, "product_name": TEXT, "is_crawl": FLAG}
)
PAGE_RESPONSES = _build_struct(
    {"url": TEXT, "attempt": LONG, "status": INT, "html": TEXT}
)

NUMBERED_LINES = _build_struct({"line_no": LONG, "line": TEXT})

# Columns of the headerless IP range file, in file order.
IP_RANGES = _build_struct(
    {
        "ip_from": LONG,
        "ip_to": LONG,
        "country_code": TEXT,
        "country_name": TEXT,
        "region_name": TEXT,
        "city_name": TEXT,
        "latitude": DOUBLE,
        "longitude": DOUBLE,
    }
)
