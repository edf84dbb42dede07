"""String parsing and normalization."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's `trim` removes only ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def literal_map(mapping: Mapping[str, str]) -> Column:
    """Build a literal map column for string lookups. Missing keys return null."""
    return F.create_map(*(F.lit(text) for pair in mapping.items() for text in pair))


def to_integer(col_name: str) -> Column:
    """Parse ASCII digits with an optional sign and surrounding whitespace as a bigint, or null if invalid."""
    text = F.col(col_name)
    digits = F.regexp_extract(
        text, r"^\p{IsWhite_Space}*+([+-]?[0-9]++)\p{IsWhite_Space}*+\z", 1
    )
    return (
        F.when(text.rlike(r"^[0-9]{1,18}\z"), text)
        .otherwise(empty_to_null(digits))
        .try_cast("bigint")
    )


def normalize_search_term(text: Column | str) -> Column:
    """Lowercase a search term, then trim and collapse its whitespace. Return null if it is blank."""
    return empty_to_null(
        F.lower(F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " ")))
    )


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of an HTTP or HTTPS URL, or null for any other input."""
    return F.lower(
        empty_to_null(F.regexp_extract(url, r"^(?i:https?)://([^/?#:]+)", 1))
    )
