"""Removal of empty values from nested records.

A value is empty if it is null, the empty string, or an array or struct that contains only empty
values. Zero, false and whitespace are not empty. Empty array elements are dropped. Structs have a
fixed schema, so empty fields are set to null instead.

The expressions are generated from the schema as SQL strings; see `sql_text` for the rationale.
"""

from pyspark.sql.types import ArrayType, DataType, StringType, StructType


def is_non_empty_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL predicate that is true if `expr` is non-empty, and false or null otherwise."""
    match data_type:
        case StringType():
            return f"{expr} <> ''"
        case ArrayType(elementType=element_type):
            return f"exists({expr}, item -> {is_non_empty_sql('item', element_type)})"
        case StructType(fields=fields):
            return " OR ".join(
                is_non_empty_sql(f"{expr}.`{field.name}`", field.dataType)
                for field in fields
            )
        case _:
            return f"{expr} IS NOT NULL"


def non_empty_elements_sql(array_expr: str, data_type: ArrayType) -> str:
    """Build SQL that filters empty elements out of `array_expr`, leaving the others unchanged."""
    return f"filter({array_expr}, item -> {is_non_empty_sql('item', data_type.elementType)})"


def drop_empty_values_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that recursively removes empty values from `expr`, preserving element order and duplicates."""
    match data_type:
        case StringType():
            return f"if({is_non_empty_sql(expr, data_type)}, {expr}, NULL)"
        case ArrayType(elementType=element_type):
            cleaned_sql = f"transform({non_empty_elements_sql(expr, data_type)}, item -> {drop_empty_values_sql('item', element_type)})"
            return f"if({is_non_empty_sql(expr, data_type)}, {cleaned_sql}, NULL)"
        case StructType(fields=fields):
            field_exprs = (
                f"{drop_empty_values_sql(f'{expr}.`{field.name}`', field.dataType)} AS `{field.name}`"
                for field in fields
            )
            return f"struct({', '.join(field_exprs)})"
        case _:
            return expr
