"""IP geolocation using a table of address ranges.

An address is checked only against the range with the greatest start <= the address, with inclusive bounds.
An outer range therefore doesn't resume after a nested one, and the narrowest range wins ties on start.

A plain `between` would make Spark run a nested loop join of all addresses and ranges. Instead the ranges are
made disjoint and exploded into each bucket of the address space that they overlap, which turns the lookup
into an equi-join. Disjoint ranges add at most one extra row per bucket, regardless of their width.
Buckets are narrower where ranges are dense, so each address is compared with only a few candidates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions.addresses import ip_to_hex, ip_to_long
from cartwake.functions.text import empty_to_null
from cartwake.operators.events import count_events
from cartwake.operators.joins import Dimension, TableSize, measure_size
from cartwake.session import materialize

LOCATION_NAME_COLUMNS = ("country_code", "country_name", "region_name", "city_name")
COORDINATE_COLUMNS = ("latitude", "longitude")
GEO_COLUMNS = ("country", "region", "city")
LOCATION_COLUMNS = (*GEO_COLUMNS, *COORDINATE_COLUMNS)

_NUM_ZONES = 256
_RANGES_PER_BUCKET = 8

# The IPv4 space is split into this many equal-sized blocks. Dense blocks are subdivided into buckets.
_NUM_BLOCKS = 2**16
_BLOCK_SIZE = 2**32 // _NUM_BLOCKS

_MAX_BOUNDARIES = 2**16


def _with_next_start(
    ranges: DataFrame, zone: Column, tiebreakers: Sequence[str]
) -> DataFrame:
    """Deduplicate ranges on `_start`, keeping the lowest by `tiebreakers`, and add the next start as `_next`.

    Each zero-based `zone` of the address space is sorted separately. Its first start is copied to all earlier
    zones as a sentinel row, so the last range of a zone finds its successor without a global sort.
    """
    zoned = ranges.withColumns({"_zone": zone, "_own": F.lit(True)})
    sentinels = (
        zoned.groupBy("_zone")
        .agg(F.min("_start").alias("_start"))
        .select(
            "_start",
            F.explode(F.sequence(F.lit(-1), F.col("_zone") - 1)).alias("_zone"),
        )
    )
    zone_window = Window.partitionBy("_zone").orderBy(
        "_start", *map(F.desc_nulls_first, tiebreakers)
    )
    return (
        zoned.unionByName(sentinels, allowMissingColumns=True)
        .withColumn("_next", F.lead("_start").over(zone_window))
        .where("_own AND _next IS DISTINCT FROM _start")
        .drop("_zone", "_own")
    )


def _round_down(number: Column | str, step: Column | int) -> Column:
    """Clamp `number` to the IPv4 space and round it down to a multiple of `step`."""
    clamped = F.least(F.greatest(number, F.lit(0)), F.lit(2**32 - 1))
    return clamped - clamped % step


def disjoint_ranges(ranges: DataFrame, *, include_start: bool = True) -> DataFrame:
    """Return one range per start, clipped to end before the next. Ranges with null or reversed bounds are dropped.

    If `include_start` is false, each range begins one address later, and the previous range may cover its old start.
    """
    start_offset = int(not include_start)
    zone_size = 2**32 // _NUM_ZONES
    valid = ranges.where("ip_from <= ip_to").withColumnRenamed("ip_from", "_start")
    zone = F.floor(_round_down("_start", zone_size) / zone_size)
    clipped = _with_next_start(
        valid, zone, ("ip_to", *LOCATION_NAME_COLUMNS, *COORDINATE_COLUMNS)
    ).selectExpr(
        f"_start + {start_offset} AS ip_from",
        f"least(ip_to, _next - {1 - start_offset}) AS ip_to",
        *LOCATION_NAME_COLUMNS,
        *COORDINATE_COLUMNS,
    )
    return clipped.where("ip_from <= ip_to")


def _bucket_widths(ranges: DataFrame) -> DataFrame:
    """Compute a power-of-two bucket `_width` for each dense `_block`, targeting `_RANGES_PER_BUCKET` ranges each."""
    shift_bits = f"int(ceil(log2(count / {_RANGES_PER_BUCKET})))"
    return (
        ranges.groupBy(_round_down("ip_from", _BLOCK_SIZE).alias("_block"))
        .count()
        .where(F.col("count") > _RANGES_PER_BUCKET)
        .selectExpr(
            "_block", f"greatest(shiftright({_BLOCK_SIZE}L, {shift_bits}), 1) AS _width"
        )
    )


def _bisect_right(boundaries: Sequence[str], value_col: str) -> Column:
    """Count the sorted `boundaries` that are <= `value_col`, using binary search."""
    boundary_array = F.split(F.lit(",".join(boundaries)), ",")
    strides = F.lit(
        [2**power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def advance(pos: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(boundary_array, pos + stride) <= F.col(value_col),
            pos + stride,
        ).otherwise(pos)

    return F.aggregate(strides, F.lit(0), advance)


def _build_bucket_dimension(
    bucketed: DataFrame, bound_cols: Sequence[str], size: TableSize, buckets: int
) -> Dimension:
    geo_cols = [empty_to_null(f"{name}_name").alias(name) for name in GEO_COLUMNS]
    entries = bucketed.select("_bucket", *bound_cols, *geo_cols, *COORDINATE_COLUMNS)
    return Dimension(
        entries, "_bucket", size.total_bytes + buckets * size.widest_row_bytes
    )


def _bucket_width() -> Column:
    return F.coalesce("_width", F.lit(_BLOCK_SIZE))


def _with_bucket_widths(blocks: DataFrame, widths: DataFrame) -> DataFrame:
    # Safe to broadcast: `widths` has at most `_NUM_BLOCKS` rows.
    return blocks.join(F.broadcast(widths), "_block", "left")


def _collect_boundaries(starts: DataFrame) -> list[str]:
    return sorted({"0" * 32, *(row[0] for row in starts.take(_MAX_BOUNDARIES))})


@dataclass(frozen=True)
class RangeIndex:
    """Bucketed index for IP range lookups. Build with `of_ranges` or `of_hex_ranges`, or load with `of_tables`.

    `buckets` defines how the address space is split. `in_buckets` adds the `_number` and `_bucket` of each row's `ip`,
    and `covers` is the join condition that selects the matching range from `entries`.
    """

    entries: Dimension
    buckets: DataFrame
    in_buckets: Callable[[DataFrame], DataFrame]
    covers: Column

    @classmethod
    def _by_widths(cls, entries: Dimension, widths: DataFrame) -> "RangeIndex":
        def assign_buckets(df: DataFrame) -> DataFrame:
            parsed = df.withColumn("_number", ip_to_long("ip"))
            with_block = parsed.withColumn(
                "_block", _round_down("_number", _BLOCK_SIZE)
            )
            return _with_bucket_widths(with_block, widths).withColumn(
                "_bucket", _round_down("_number", _bucket_width())
            )

        return cls(
            entries,
            widths,
            assign_buckets,
            covers=F.expr("_number BETWEEN _start AND _end"),
        )

    @classmethod
    def _by_borders(
        cls, entries: Dimension, starts: DataFrame, boundaries: Sequence[str]
    ) -> "RangeIndex":
        def assign_buckets(df: DataFrame) -> DataFrame:
            return df.withColumn("_number", ip_to_hex("ip")).withColumn(
                "_bucket", _bisect_right(boundaries, "_number")
            )

        in_range = F.expr(
            "_number BETWEEN _start AND _end AND (_next IS NULL OR _number < _next)"
        )
        return cls(entries, starts, assign_buckets, in_range)

    @classmethod
    def of_ranges(
        cls, ranges: DataFrame, *, include_start: bool = True
    ) -> "RangeIndex":
        """Index the `disjoint_ranges` of a table with the 64-bit bounds `ip_from` and `ip_to`."""

        def explode_range(
            low: Column | str, high: Column | str, step: Column
        ) -> Column:
            return F.explode(
                F.sequence(_round_down(low, step), _round_down(high, step), step)
            )

        widths = _bucket_widths(ranges)
        clipped_bounds = F.greatest("_start", "_block"), F.least(
            "_end", F.col("_block") + (_BLOCK_SIZE - 1)
        )
        bucketed = (
            disjoint_ranges(ranges, include_start=include_start)
            .withColumnsRenamed({"ip_from": "_start", "ip_to": "_end"})
            .withColumn("_block", explode_range("_start", "_end", F.lit(_BLOCK_SIZE)))
            .transform(_with_bucket_widths, widths)
            .withColumn("_bucket", explode_range(*clipped_bounds, _bucket_width()))
        )
        size = measure_size(ranges)
        entries = _build_bucket_dimension(
            bucketed,
            ("_start", "_end"),
            size,
            buckets=_NUM_BLOCKS + 2 * size.rows // _RANGES_PER_BUCKET,
        )
        return cls._by_widths(entries, widths)

    @classmethod
    def of_hex_ranges(cls, ranges: DataFrame) -> "RangeIndex":
        """Index the valid rows of `parse_range_lines`, keeping the lowest `line_no` among duplicate ranges.

        IPv6 ranges cluster in small parts of the address space, so the bucket boundaries are a bounded,
        pseudo-random sample of the range starts. The sample affects performance only, not results.
        """
        bounds = ranges.selectExpr(
            "from_hex AS _start",
            "to_hex AS _end",
            "line_no",
            *LOCATION_NAME_COLUMNS,
            *COORDINATE_COLUMNS,
        )
        valid = materialize(bounds).where("_start IS NOT NULL")
        size = measure_size(valid)
        sample_size = min(size.rows // _RANGES_PER_BUCKET + 1, _MAX_BOUNDARIES)
        sampled_starts = (
            valid.select("_start")
            .orderBy(F.xxhash64("_start"), "_start")
            .limit(sample_size)
        )
        boundaries = _collect_boundaries(sampled_starts)
        indexed = valid.withColumn("_first", _bisect_right(boundaries, "_start"))
        bucketed = (
            _with_next_start(
                indexed,
                F.floor(F.col("_first") * _NUM_ZONES / len(boundaries)),
                ("_end", "line_no"),
            )
            .withColumn("_reach", F.least("_end", "_next"))
            .withColumn(
                "_bucket",
                F.explode(F.sequence("_first", _bisect_right(boundaries, "_reach"))),
            )
        )
        return cls._by_borders(
            _build_bucket_dimension(
                bucketed, ("_start", "_end", "_next"), size, len(boundaries)
            ),
            sampled_starts,
            boundaries,
        )

    @classmethod
    def of_tables(cls, entries: DataFrame, buckets: DataFrame) -> "RangeIndex":
        """Load an index from the stored output of `tables`."""
        entries, buckets = (
            df.toDF(
                *(
                    name if name in LOCATION_COLUMNS else f"_{name}"
                    for name in df.columns
                )
            )
            for df in (entries, buckets)
        )
        dimension = Dimension.measured(entries, "_bucket")
        if "_width" in buckets.columns:
            return cls._by_widths(dimension, buckets)
        return cls._by_borders(dimension, buckets, _collect_boundaries(buckets))

    def tables(self) -> list[DataFrame]:
        """Return the entries and buckets, stripping the leading underscores that would hide columns once stored."""
        dfs = (self.entries.rows, self.buckets)
        return [df.toDF(*(name.removeprefix("_") for name in df.columns)) for df in dfs]

    def materialized(self) -> "RangeIndex":
        """Return a copy of the index with its entries materialized, for jobs that run repeated lookups."""
        return replace(
            self, entries=replace(self.entries, rows=materialize(self.entries.rows))
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the `LOCATION_COLUMNS` for `ip`. Rows with invalid or unmatched addresses are kept."""
        return self.entries.attach(self.in_buckets(df), self.covers).select(
            *df.columns, *LOCATION_COLUMNS
        )


def address_counts(events: DataFrame) -> DataFrame:
    """Count distinct `events` per non-empty `ip`, without normalizing the address."""
    return count_events(events.where("ip <> ''"), "ip")


def compare_range_editions(
    addresses: DataFrame, old: RangeIndex, new: RangeIndex
) -> DataFrame:
    """Report how `address_counts` would move between countries if the `new` ranges replaced the `old` ones."""
    old_locations = old.locate(addresses).select(
        "ip", "events", F.struct(*GEO_COLUMNS).alias("old")
    )
    return (
        new.locate(old_locations)
        .groupBy(
            F.col("old.country").alias("old_country"),
            F.col("country").alias("new_country"),
        )
        .agg(
            F.count("*").alias("addresses"),
            F.sum("events").alias("events"),
            F.count_if(F.col("old") != F.struct(*GEO_COLUMNS)).alias("moved_addresses"),
        )
    )
