"""Helpers for comparing results with each other and with DuckDB queries over the same data directory."""

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from cartwake.sources.datasets import INPUT_SCHEMAS, get_input_path
from tests.building import make_df


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(get_input_path(data_dir, table_name)).to_pylist()


def run_sql(
    query: str, data_dir: str, tables: Iterable[str] = INPUT_SCHEMAS
) -> pa.Table:
    """Run a query in an in-memory DuckDB database with a view for each input table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in tables:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{get_input_path(data_dir, table_name)}'"
            )
        return connection.sql(query).to_arrow_table()


def evaluate_expression(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> list:
    """Evaluate an expression over the `text` column and return one result per value in `texts`."""
    return [
        row[0]
        for row in make_df(spark, zip(texts), "text string")
        .select(expression)
        .collect()
    ]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert flat rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan tree after adaptive query execution."""
    df.collect()
    return get_plan(df).partition("== Initial Plan ==")[0]


def count_shuffled_rows(spark: SparkSession, action: Callable, *args) -> int:
    """Run an action and return the total shuffle write records across all its jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action(*args)
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    assert stage_ids
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def non_floats_first_key(row: tuple) -> tuple[str, str]:
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return sorted(
        (tuple(map(_normalize_value, row.values())) for row in table.to_pylist()),
        key=non_floats_first_key,
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_matches_sql(
    result: DataFrame | pa.Table,
    query: str,
    data_dir: str,
    tables: Iterable[str] = INPUT_SCHEMAS,
) -> None:
    """Assert that `result` has the same columns and rows as the DuckDB query, ignoring row order."""
    result = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(query, data_dir, tables)
    assert result.column_names == expected.column_names
    actual_rows = _sorted_rows(result)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"
