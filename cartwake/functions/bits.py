"""Bitmap encoding for dense integer sets, such as event IDs and offsets.

Each range of 64 consecutive integers maps to one bitmap word. Grouping by word index deduplicates values
before the shuffle and packs up to 64 integers into one row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BIT_POSITION = 63


def bitmap_word_index(col_name: str) -> Column:
    """Return the index of the bitmap word that contains an integer."""
    return F.shiftright(col_name, MAX_BIT_POSITION.bit_length())


def bitmap_bit_offset(col_name: str) -> Column:
    """Return an integer's bit offset within its word, from 0 to `MAX_BIT_POSITION`."""
    return F.col(col_name).bitwiseAND(MAX_BIT_POSITION).cast("int")


def bitmap_word_agg(col_name: str) -> Column:
    """Aggregate integers that share a word index into a 64-bit bitmap."""
    return F.bit_or(
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), bitmap_bit_offset(col_name)
        )
    )
