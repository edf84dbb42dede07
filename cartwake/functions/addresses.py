"""Numeric conversions for IP addresses.

IPv4 and IPv6 share one numeric address space, so `::10.1.2.3` equals `10.1.2.3`. A 128-bit value overflows
every Spark numeric type, so it is encoded as 32 lowercase hex digits, which preserves numeric sort order.

The functions take a column name. Surrounding whitespace and IPv6 zone IDs are allowed. Addresses with
ports, brackets, prefix lengths or leading zeros in an IPv4 octet are invalid and return null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwake.functions.sql_text import let_sql, quote_literal
from cartwake.functions.text import WHITESPACE

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV6_GROUPS = "(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,7})"
_IPV4 = quote_literal(rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z")
_IPV6 = quote_literal(rf"^{_IPV6_GROUPS}?(?:::{_IPV6_GROUPS}?)?\z")
_IPV6_WITH_OPTIONAL_ZONE = quote_literal(
    r"^([0-9A-Fa-f.]*+:[0-9A-Fa-f:.]*+)(?:%[^%/]++)?\z"
)
_HIGH_IPV6 = quote_literal("^[1-9a-f][0-9a-f]*+:")
_MAX_DECIMAL_DIGITS = len(str(2**128))


def _padded_hex_sql(number_expr: str, width: int) -> str:
    return f"lpad(lower(hex({number_expr})), {width}, '0')"


def _ipv4_to_long_sql(ip_expr: str) -> str:
    octets = (
        f"bigint(substring_index(substring_index({ip_expr}, '.', {n}), '.', -1))"
        for n in (1, 2, 3, 4)
    )
    weighted_octets = (f"{octet} * {256 ** (3 - i)}" for i, octet in enumerate(octets))
    return f"if({ip_expr} RLIKE {_IPV4}, {' + '.join(weighted_octets)}, NULL)"


def _ipv6_to_hex_sql(ip_expr: str) -> str:
    """Convert an embedded IPv4 suffix to two groups, pad each group to four digits, and expand `::` with zeros."""
    prefix_sql = "left(bare, length(bare) - length(tail))"
    padded_sql = "if(half = '', '', array_join(transform(split(half, ':'), digits -> lpad(digits, 4, '0')), ''))"
    return let_sql(
        """CASE WHEN size(halves) = 1 THEN if(length(halves[0]) = 32, halves[0], NULL)
                WHEN length(halves[0]) + length(halves[1]) < 32
                THEN rpad(halves[0], 32 - length(halves[1]), '0') || halves[1] END""",
        bare=f"lower(regexp_extract({ip_expr}, {_IPV6_WITH_OPTIONAL_ZONE}, 1))",
        tail="substring_index(bare, ':', -1)",
        tail_hex=_padded_hex_sql(_ipv4_to_long_sql("tail"), 8),
        grouped=f"coalesce({prefix_sql} || left(tail_hex, 4) || ':' || right(tail_hex, 4), bare)",
        halves=f"if(grouped RLIKE {_IPV6}, transform(split(grouped, '::'), half -> {padded_sql}), NULL)",
    )


def _ip_to_hex_sql(ip_expr: str) -> str:
    """Slow path for any address format. Callers try plain IPv4 first, since it covers nearly all traffic."""
    hex_sql = f"coalesce({_padded_hex_sql(_ipv4_to_long_sql('stripped'), 32)}, {_ipv6_to_hex_sql('stripped')})"
    return let_sql(hex_sql, stripped=f"btrim({ip_expr}, {quote_literal(WHITESPACE)})")


def ip_to_hex(col_name: str) -> Column:
    """Convert an IP address to a 32-digit hex string."""
    return F.expr(
        f"coalesce({_padded_hex_sql(_ipv4_to_long_sql(col_name), 32)}, {_ip_to_hex_sql(col_name)})"
    )


def _hex_to_long_sql(hex_expr: str, upper_bound: int) -> str:
    return f"if({hex_expr} < '{upper_bound:032x}', bigint(conv(right({hex_expr}, 16), 16, 10)), NULL)"


def hex_to_long(name: str, below: int = 2**63) -> Column:
    """Convert a 32-digit hex string to a 64-bit integer, or null if the value is not less than `below`."""
    return F.expr(_hex_to_long_sql(name, below))


def ip_to_long(col_name: str) -> Column:
    """Convert an IP address to a 64-bit integer, or null on overflow."""
    fallback_sql = let_sql(
        _hex_to_long_sql("digits", 2**63), digits=_ip_to_hex_sql(col_name)
    )
    return F.expr(
        f"coalesce({_ipv4_to_long_sql(col_name)}, if({col_name} RLIKE {_HIGH_IPV6}, NULL, {fallback_sql}))"
    )


def decimal_to_hex(name: str) -> Column:
    """Losslessly convert ASCII decimal digits to 32 hex digits. Return null for other text or values >= 2^128.

    The value is `head * 10^16 + tail`, one digit beyond Spark's maximum decimal precision. Since 10^16 is
    `5^16 * 2^16`, the low 16 bits depend only on the tail, and the remaining 112 bits fit in a decimal.
    """
    large_value_sql = let_sql(
        f"if(padded < '{2**128}', {_padded_hex_sql(f'high div {2**56}', 14)} || {_padded_hex_sql(f'bigint(high % {2**56})', 14)}"
        f" || {_padded_hex_sql(f'tail % {2**16}', 4)}, NULL)",
        padded=f"lpad(trim(LEADING '0' FROM {name}), {_MAX_DECIMAL_DIGITS}, '0')",
        tail="bigint(right(padded, 16))",
        high=f"CAST(left(padded, {_MAX_DECIMAL_DIGITS - 16}) AS DECIMAL(23, 0)) * {5**16}BD + shiftright(tail, 16)",
    )
    return F.expr(
        rf"""CASE WHEN {name} RLIKE r'^[0-9]{{1,18}}\z' THEN {_padded_hex_sql(f"bigint({name})", 32)}
                  WHEN {name} RLIKE r'^(?=[0-9])0*+[0-9]{{0,{_MAX_DECIMAL_DIGITS}}}\z' THEN {large_value_sql} END"""
    )
