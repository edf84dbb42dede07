"""Price parsing and monetary aggregations using exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwake.functions.text import empty_to_null

PRICE_TYPE = "decimal(18,2)"
MONEY_TYPE = "decimal(38,2)"


def parse_price(text: Column) -> Column:
    """Parse a localized price: `1,234.56`, `1.234,56`, `1'234.56` and `€ 1 234,56` are equivalent.

    The last dot or comma is the decimal separator if one or two digits follow it; all others are grouping
    separators. A minus sign before the first digit makes the price negative. Return null if the text has
    no digits or the value is 10^16 or more.
    """
    numeric_text = F.regexp_replace(text, "[^0-9.,]+", "")
    normalized = F.replace(
        F.regexp_replace(numeric_text, r"[.,](?![0-9]{1,2}[.,]*+\z)", ""),
        F.lit(","),
        F.lit("."),
    )
    sign = F.when(text.rlike("^[^0-9-]*+-"), "-").otherwise("")
    return F.concat(sign, empty_to_null(normalized)).try_cast(PRICE_TYPE)


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Return quantity times unit price, or null if either is null."""
    return (quantity.cast("decimal(19,0)") * unit_price).cast(MONEY_TYPE)


def sum_money(values: Column | str) -> Column:
    """Sum the non-null monetary values, returning 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0)).cast(MONEY_TYPE)


def sum_units(quantities: Column | str) -> Column:
    """Sum the non-null quantities, returning 0 if there are none."""
    return F.coalesce(F.sum(quantities), F.lit(0))
