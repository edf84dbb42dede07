"""Parsers for IP address lists and IP range files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions.addresses import ip_to_hex, decimal_to_hex, hex_to_long
from cartwake.functions.sql_text import quote_literal
from cartwake.functions.text import empty_to_null, strip
from cartwake.operators.geo import COORDINATE_COLUMNS, LOCATION_NAME_COLUMNS
from cartwake.schemas import IP_RANGES

_NOT_BLANK = r"line RLIKE r'\P{IsWhite_Space}'"
_CSV_CELL = '("(?:[^"]++|"")*+"|[^,"]*+)'
_DECIMAL_NUMBER = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def parse_address_lines(lines: DataFrame) -> DataFrame:
    """Replace `line` with a whitespace-stripped `ip` column, dropping blank lines and keeping duplicates."""
    return lines.where(_NOT_BLANK).withColumn("ip", strip("line")).drop("line")


def with_numeric_ip(df: DataFrame) -> DataFrame:
    """Add `ip_version`, `ip_hex` and, for values below 2^32, `ip_number`. All three are null if `ip` is invalid."""
    ip_version = F.expr(
        "CASE WHEN ip_hex IS NULL THEN NULL WHEN contains(ip, ':') THEN 6 ELSE 4 END AS ip_version"
    )
    ip_number = hex_to_long("ip_hex", below=2**32).alias("ip_number")
    return df.withColumn("ip_hex", ip_to_hex("ip")).select(
        *df.columns, ip_version, "ip_hex", ip_number
    )


def _with_csv_fields(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each non-blank CSV line into `columns`. All are null if the field count or quoting is invalid.

    An unquoted empty field is null, while a quoted one is an empty string. Spark's CSV reader is unsuitable here:
    it either repairs bad quoting silently or lets an unclosed quote consume the following lines.
    """
    line_pattern = quote_literal(rf"^(?:{_CSV_CELL},){{{len(columns)}}}\z")
    unquote_sql = """if(startswith(cell, '"'), replace(substr(cell, 2, length(cell) - 2), '""', '"'), nullif(cell, ''))"""
    fields_sql = f"transform(regexp_extract_all(line || ',', {quote_literal(_CSV_CELL + ',')}), cell -> {unquote_sql})"
    return (
        lines.where(_NOT_BLANK)
        .selectExpr(
            "*", f"if(line || ',' RLIKE {line_pattern}, {fields_sql}, NULL) AS cells"
        )
        .selectExpr(
            *lines.columns,
            *(f"cells[{index}] AS {name}" for index, name in enumerate(columns)),
        )
    )


def _validate_ranges(ranges: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Insert `is_valid` before `columns` and null them out in invalid rows. The first two are the range bounds."""
    passthrough_cols = [name for name in ranges.columns if name not in columns]
    flagged = ranges.selectExpr(
        "*", f"({columns[0]} <= {columns[1]}) IS TRUE AS is_valid"
    )
    return flagged.selectExpr(
        *passthrough_cols,
        "is_valid",
        *(f"if(is_valid, {name}, NULL) AS {name}" for name in columns),
    )


def parse_narrow_range_lines(lines: DataFrame) -> DataFrame:
    """Parse IP range CSV lines with bounds of up to 64 bits into the `IP_RANGES` schema, dropping blank lines.

    `is_valid` is true if a line has eight fields and the first two are ordered bounds. Invalid lines keep their
    raw text, with all parsed columns null. `NA`, `None` and `-` are ordinary strings, not null markers.
    """
    typed_cols = {
        field.name: F.col(field.name).try_cast(field.dataType) for field in IP_RANGES
    }
    return _validate_ranges(
        _with_csv_fields(lines, IP_RANGES.names).withColumns(typed_cols),
        IP_RANGES.names,
    )


def parse_range_lines(lines: DataFrame) -> DataFrame:
    """Parse IP range CSV lines with bounds of up to 128 bits, dropping blank lines.

    `is_valid` is true if a line has eight fields and the first two are ordered bounds, which become `from_hex`
    and `to_hex`. Empty location names become null. Invalid lines keep their raw text, with all parsed columns null.
    """
    columns = ("from_hex", "to_hex", *LOCATION_NAME_COLUMNS, *COORDINATE_COLUMNS)

    def parse_coordinate(name: str) -> Column:
        cast_sql = f"try_cast({name} AS DOUBLE)"
        return F.expr(
            f"if({name} RLIKE {quote_literal(_DECIMAL_NUMBER)} AND abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"
        )

    parsers = (
        [decimal_to_hex] * 2
        + [empty_to_null] * len(LOCATION_NAME_COLUMNS)
        + [parse_coordinate] * len(COORDINATE_COLUMNS)
    )
    typed_cols = {
        name: parse(name) for name, parse in zip(columns, parsers, strict=True)
    }
    return _validate_ranges(
        _with_csv_fields(lines, columns).withColumns(typed_cols), columns
    )
