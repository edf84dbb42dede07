"""Skew-resistant joins for data where a single key holds a large share of the rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions.time import period_index

BROADCAST_LIMIT_BYTES = 256 * 2**20
MAX_HOT_KEYS = 10_000
_FIELD_BYTES = 16
_BROADCAST_LIMIT_KEY = "spark.cartwake.broadcastLimitBytes"


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe, many-to-one join of `facts` to `lookup`.

    Adaptive query execution (AQE) broadcasts the lookup if it is small, and otherwise splits skewed
    fact partitions. Skew handling requires a new shuffle on both sides, which a plain join to an
    aggregate on the same keys lacks. The null-safe comparison forces that shuffle on each side.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return facts.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    condition: Column | None = None,
    keyed: DataFrame | None = None,
) -> DataFrame:
    """Left join `facts` to `lookup`, salting the most frequent keys to spread them across tasks.

    Only the lookup rows for hot keys are replicated; any other key holds less than 1 / `MAX_HOT_KEYS`
    of the facts. The salt is derived from the input partition ID, so it is stable across task retries.
    Pass `keyed` to count key frequencies from a DataFrame that is cheaper to compute than `facts`.
    """
    num_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_keys = (
        (facts if keyed is None else keyed)
        .groupBy(key)
        .count()
        .orderBy(F.desc("count"), key)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(top_keys.select(key, F.lit(num_salts).alias("_salts")))
    num_copies = F.coalesce("_salts", F.lit(1))
    left = lookup_join(facts, hot_keys, [key]).withColumn(
        "_salt", F.spark_partition_id() % num_copies
    )
    right = lookup_join(lookup, hot_keys, [key]).withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), num_copies - 1))
    )
    salt_match = F.col("_salt") == F.col("_copy")
    joined = _left_join(
        left.drop("_salts"),
        right,
        key,
        salt_match if condition is None else salt_match & condition,
    )
    return joined.drop("_salt", "_salts", "_copy")


def _left_join(
    facts: DataFrame, lookup: DataFrame, key: str, condition: Column | None
) -> DataFrame:
    join_condition = F.col(key) == F.col("_lookup_key")
    join_condition = join_condition if condition is None else join_condition & condition
    return facts.join(
        lookup.withColumnRenamed(key, "_lookup_key"), join_condition, "left"
    ).drop("_lookup_key")


@dataclass(frozen=True)
class TableSize:
    """Row count and estimated in-memory size of a table."""

    rows: int
    total_bytes: int
    widest_row_bytes: int


def measure_size(df: DataFrame) -> TableSize:
    """Estimate the size of a DataFrame of scalar columns in a single aggregation."""
    lengths = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = " + ".join([str(_FIELD_BYTES * len(df.columns)), *lengths])
    return TableSize(
        *df.selectExpr(
            "count(*)",
            f"coalesce(sum({row_bytes}), 0)",
            f"coalesce(max({row_bytes}), 0)",
        ).first()
    )


def _can_broadcast(df: DataFrame, size_bytes: int) -> bool:
    return size_bytes <= int(
        df.sparkSession.conf.get(_BROADCAST_LIMIT_KEY, str(BROADCAST_LIMIT_BYTES))
    )


def semi_join_on_keys(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `existing` rows whose keys occur in `incoming`. Small key sets are broadcast to avoid a shuffle."""
    keys_df = incoming.select(*keys)
    keys_df = (
        F.broadcast(keys_df)
        if _can_broadcast(keys_df, measure_size(keys_df).total_bytes)
        else keys_df.distinct()
    )
    return existing.join(keys_df, list(keys), "left_semi")


@dataclass(frozen=True)
class Dimension:
    """A dimension table for enriching facts, with an upper bound on its size.

    Enrichment touches every event, so it uses a much higher broadcast threshold than Spark's default.
    """

    rows: DataFrame
    key: str
    size_bytes: int

    @classmethod
    def measured(cls, df: DataFrame, key: str) -> "Dimension":
        return cls(df, key, measure_size(df).total_bytes)

    @property
    def is_broadcast(self) -> bool:
        """Whether `attach` uses a broadcast join, which avoids shuffling the facts."""
        return _can_broadcast(self.rows, self.size_bytes)

    def attach(
        self,
        facts: DataFrame,
        condition: Column | None = None,
        keyed: DataFrame | None = None,
    ) -> DataFrame:
        """Left join `facts` to this dimension, using a broadcast if it is small enough and `salted_join` otherwise."""
        if self.is_broadcast:
            return _left_join(facts, F.broadcast(self.rows), self.key, condition)
        return salted_join(facts, self.rows, self.key, condition, keyed)


def with_lookups(
    facts: DataFrame, keys: Sequence[str], lookup_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Enrich `facts` with the columns that `lookup_fn` adds based on `keys`.

    Each join copies wide rows field by field, so non-key columns are packed into a struct that is copied as a unit.
    """
    passthrough_cols = {
        name: F.col("_others")[name].alias(name)
        for name in facts.columns
        if name not in keys
    }
    packed = facts.select(
        *keys, F.struct(*(f"`{name}`" for name in passthrough_cols)).alias("_others")
    )
    joined = lookup_fn(packed)
    return joined.select(
        *(passthrough_cols.get(name, name) for name in facts.columns),
        *joined.drop(*packed.columns).columns,
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance: int,
    *,
    forward: bool = False,
) -> DataFrame:
    """Join each left row on `keys` to the nearest right row 0 to `tolerance` seconds earlier (later if `forward`).

    Both sides must have a `time_stamp`. The new `mark` column is a struct of the right row's timestamp and other
    non-key columns, which also break timestamp ties. It is null if there is no match, and null keys never match.

    Time is split into buckets of `tolerance` seconds, so a match is in the left row's bucket or the adjacent one.
    The right side is deduplicated to one row per key and second before the shuffle, plus one carried over from the
    adjacent bucket. If the left side is also aggregated per second, task size stays bounded even for hot keys.
    """
    timestamp = F.col("time_stamp")
    time_bucket = period_index(timestamp, max(tolerance, 1))
    nearest_agg, direction = (F.min, -1) if forward else (F.max, 1)
    value_cols = [name for name in right.columns if name not in (*keys, "time_stamp")]

    target_buckets = F.array(
        F.struct(time_bucket.alias("_slice"), (timestamp * direction).alias("_turn")),
        F.struct((time_bucket + direction).alias("_slice"), F.lit(None).alias("_turn")),
    )
    candidates = (
        right.dropna(subset=list(keys))
        .select(
            *keys,
            F.struct(timestamp, *value_cols).alias("_mark"),
            F.inline(target_buckets),
        )
        .groupBy(*keys, "_slice", "_turn")
        .agg(nearest_agg("_mark").alias("_mark"))
    )
    timeline = left.withColumns(
        {"_slice": time_bucket, "_turn": timestamp * direction}
    ).unionByName(candidates, allowMissingColumns=True)
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(F.asc_nulls_first("_turn"), F.isnull("_mark"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within_tolerance = F.abs(timestamp - F.col("mark.time_stamp")) <= tolerance
    return (
        timeline.withColumn(
            "mark", F.last("_mark", ignorenulls=True).over(running_window)
        )
        .where(F.isnull("_mark"))
        .select(*left.columns, F.when(within_tolerance, F.col("mark")).alias("mark"))
    )
