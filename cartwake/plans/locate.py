"""Geolocate IP addresses from text files and manage the lake's active IP range edition."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartwake import schemas
from cartwake.operators.address_files import (
    parse_address_lines,
    parse_narrow_range_lines,
    parse_range_lines,
)
from cartwake.operators.geo import RangeIndex
from cartwake.session import materialize, run_concurrently
from cartwake.sources.datasets import (
    CATALOG_PREFIX,
    resolve_input_location,
    read_location,
    ensure_parallelism,
)
from cartwake.sources.lake import Lake
from cartwake.sources.table import SourceOffset, Table
from cartwake.sources.text_files import export_csv, read_lines

log = logging.getLogger(__name__)

NARROW = "ip_ranges"
DUAL_STACK = "dual_stack_ranges"
_INDEXED_EDITION_KEY = "indexed_edition"


def _parse_ranges(lines: DataFrame, dual_stack: bool) -> DataFrame:
    return materialize(
        (parse_range_lines if dual_stack else parse_narrow_range_lines)(
            ensure_parallelism(lines)
        )
    )


def _build_index(ranges: DataFrame) -> RangeIndex:
    if "from_hex" in ranges.columns:
        return RangeIndex.of_hex_ranges(ranges)
    return RangeIndex.of_ranges(ranges.to(schemas.IP_RANGES))


def _index_tables(range_table: Table) -> list[Table]:
    return [
        Table(range_table.spark, f"{range_table.path}_{suffix}")
        for suffix in ("entries", "buckets")
    ]


def _store_index(range_table: Table) -> None:
    """Write the index alongside `range_table`. Each index table records the source version it was built from."""
    index_writes = zip(
        _index_tables(range_table),
        _build_index(range_table.read()).tables(),
        strict=True,
    )
    offset = SourceOffset(_INDEXED_EDITION_KEY, range_table.last_write())
    run_concurrently(
        range_table.spark,
        *(partial(table.replace, df, offset) for table, df in index_writes),
    )


def export_locations(
    spark: SparkSession,
    range_file: str,
    address_file: str,
    output_dir: str,
    *,
    dual_stack: bool = False,
) -> DataFrame:
    """Geolocate every IP address in a text file, overwrite the CSV output, and return the results.

    Set `dual_stack` if the range file contains IPv6 ranges, whose bounds exceed 64 bits. Invalid lines in the
    range file are skipped, and their count is logged as a warning.
    """
    ranges = _parse_ranges(read_lines(spark, range_file), dual_stack)
    range_index, invalid_count = run_concurrently(
        spark, lambda: _build_index(ranges), ranges.where("NOT is_valid").count
    )
    if invalid_count:
        log.warning(
            "ignored %d lines of %s that hold no usable range",
            invalid_count,
            range_file,
        )
    addresses = parse_address_lines(read_lines(spark, address_file).select("line"))
    exported, exported_count = export_csv(range_index.locate(addresses), output_dir)
    log.info("wrote %d addresses to %s", exported_count, output_dir)
    return exported


def load_range_lines(
    lines: DataFrame, lake: Lake, *, dual_stack: bool = True
) -> DataFrame:
    """Load a range file's valid lines as the active edition, quarantine invalid lines, and return all parsed rows.

    The index is also persisted so that later jobs do not have to sort the ranges again.
    """
    parsed = _parse_ranges(lines, dual_stack)
    valid = parsed.where("is_valid").drop("line", "is_valid")
    invalid = parsed.where("NOT is_valid").select(*lines.columns)

    def write_ranges() -> int:
        if dual_stack:
            return lake[DUAL_STACK].replace(
                valid, SourceOffset(NARROW, lake[NARROW].last_write())
            )
        return lake[NARROW].replace(valid.to(schemas.IP_RANGES))

    loaded_count, quarantined_count = run_concurrently(
        lake.spark,
        write_ranges,
        lambda: lake["quarantined_range_lines"].replace(invalid),
    )
    _store_index(lake[DUAL_STACK if dual_stack else NARROW])
    log.info("loaded %d ranges, quarantined %d lines", loaded_count, quarantined_count)
    return parsed.drop("line")


def active_edition_path(lake: Lake) -> str:
    """Return the location of the last loaded ranges. A dual-stack edition records the `NARROW` version it superseded."""
    if (
        lake[DUAL_STACK].exists()
        and lake[DUAL_STACK].position(NARROW) == lake[NARROW].last_write()
    ):
        return lake.path(DUAL_STACK)
    return resolve_input_location(lake.spark, lake.root, NARROW)


def read_range_index(spark: SparkSession, location: str) -> RangeIndex:
    """Load the index for stored 64-bit or dual-stack ranges, or build it if it is missing or stale."""
    if (
        location.startswith(CATALOG_PREFIX)
        or not (range_table := Table(spark, location)).exists()
    ):
        return _build_index(read_location(spark, location, schemas.IP_RANGES))
    index_tables = _index_tables(range_table)
    if {table.position(_INDEXED_EDITION_KEY) for table in index_tables} == {
        range_table.last_write()
    }:
        return RangeIndex.of_tables(*(table.read() for table in index_tables))
    return _build_index(range_table.read())
