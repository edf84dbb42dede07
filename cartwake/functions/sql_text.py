"""Helpers for generating Spark SQL expressions from a schema or a rule table.

Expressions are built as SQL strings because parsing one is far cheaper than making hundreds of `Column` calls.
"""

from collections.abc import Iterable


def quote_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def case_when_sql(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    return f"CASE {' '.join(f'WHEN {condition} THEN {value}' for condition, value in cases)} ELSE {otherwise} END"


def let_sql(body: str, **bindings: str) -> str:
    """Bind named expressions for use in `body`. Each is evaluated once and may reference earlier bindings."""
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body
