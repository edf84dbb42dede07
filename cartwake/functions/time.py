"""Event-time helpers. Timestamps are epoch seconds and dates are UTC, regardless of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Valid timestamps fit in a signed 32-bit integer, so grouping by day yields at most 24,856 groups.
MAX_EPOCH_SECONDS = 2**31 - 1

_LOCAL_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def is_valid_epoch(epoch_seconds: Column) -> Column:
    """Check that a device timestamp is non-null and in range. Never returns null."""
    return epoch_seconds.isNotNull() & epoch_seconds.between(1, MAX_EPOCH_SECONDS)


def period_index(epoch_seconds: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a valid timestamp, counted from the epoch."""
    return F.call_function("div", epoch_seconds, F.lit(period_seconds))


def utc_day(epoch_seconds: Column | str) -> Column:
    """Return the UTC date of a valid timestamp."""
    return F.date_from_unix_date(period_index(epoch_seconds, DAY).cast("int"))


def start_of_week(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def utc_midnight_epoch(day: date) -> int:
    """Return midnight UTC at the start of `day` as epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


def parse_local_timestamp(text: Column) -> Column:
    """Parse a `YYYY-MM-DD hh:mm:ss` string as `timestamp_ntz`, or null if invalid."""
    return F.when(text.rlike(_LOCAL_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
