"""IP address parsing, IP range and geolocation queries."""

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators import geo
from cartwake.operators.address_files import (
    parse_address_lines,
    with_numeric_ip,
    parse_range_lines,
)
from cartwake.plans.locate import load_range_lines
from cartwake.queries import inputs
from cartwake.queries.shared_sql import (
    RANGES,
    DUAL_STACK_RANGES,
    geolocation_sql,
    numbered,
    strip_sql,
)
from cartwake.sources.datasets import read_input, ensure_parallelism
from cartwake.sources.lake import Lake

_LISTED = (
    f"listed AS (SELECT line_no, {strip_sql('line')} AS ip FROM ip_list WHERE ip <> '')"
)
_SEEN = "seen AS (SELECT ip, count(DISTINCT event_id) AS events FROM bronze_events WHERE ip <> '' GROUP BY ip)"


def _dual_stack_index(spark: SparkSession, data_dir: str) -> geo.RangeIndex:
    return geo.RangeIndex.of_hex_ranges(
        parse_range_lines(
            ensure_parallelism(read_input(spark, data_dir, "ip_range_lines"))
        )
    )


def ip_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the IP address list, trimming whitespace and dropping blank lines."""
    return parse_address_lines(read_input(spark, data_dir, "ip_list"))


IP_LIST_SCAN_SQL = f"WITH {_LISTED} SELECT * FROM listed"


def ip_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each listed IP address and convert it to numeric form."""
    return with_numeric_ip(
        parse_address_lines(ensure_parallelism(read_input(spark, data_dir, "ip_list")))
    )


IP_TO_NUMBER_SQL = f"""
WITH {_LISTED}
SELECT line_no, ip, ip_version, ip_hex,
       CASE WHEN starts_with(ip_hex, repeat('0', 24)) THEN ('0x' || right(ip_hex, 8))::BIGINT END AS ip_number
FROM ({numbered("listed")})"""


def ip_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a range file with IPv6 bounds as a typed table, quarantining invalid lines."""
    return load_range_lines(
        read_input(spark, data_dir, "ip_range_lines"), Lake.scratch(spark)
    )


IP_RANGE_SCAN_SQL = f"WITH {DUAL_STACK_RANGES} SELECT * FROM scanned"


def ip_range_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve overlapping IP ranges into a disjoint lookup table."""
    return geo.disjoint_ranges(read_input(spark, data_dir, "ip_ranges"))


IP_RANGE_ORDER_SQL = f"""
WITH {RANGES} SELECT * REPLACE (least(ip_to, lead(ip_from) OVER (ORDER BY ip_from) - 1) AS ip_to) FROM best_ranges"""


def ip_geolocate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension: each IP address in Bronze with its location and event count."""
    addresses = geo.address_counts(read_input(spark, data_dir, "bronze_events"))
    return (
        inputs.places(spark, data_dir)
        .locate(addresses)
        .select("ip", *geo.LOCATION_COLUMNS, "events")
    )


IP_GEOLOCATE_SQL = f"""
WITH {RANGES}, {_SEEN} SELECT ip, country, region, city, latitude, longitude, events FROM ({geolocation_sql("seen")})"""


def ip_geolocate_dual_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate each listed IPv4 or IPv6 address using the range edition with 128-bit bounds."""
    return _dual_stack_index(spark, data_dir).locate(
        ip_to_number(spark, data_dir).select("line_no", "ip", "ip_version")
    )


IP_GEOLOCATE_DUAL_STACK_SQL = f"""
WITH {DUAL_STACK_RANGES}, {_LISTED}
SELECT line_no, ip, ip_version, country, region, city, latitude, longitude FROM ({geolocation_sql("listed", "wide_ranges")})"""


def geo_edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitor IP addresses whose location differs between the active and dual-stack range editions."""
    addresses = geo.address_counts(read_input(spark, data_dir, "bronze_events"))
    return geo.compare_range_editions(
        addresses,
        old=inputs.places(spark, data_dir),
        new=_dual_stack_index(spark, data_dir),
    )


GEO_EDITION_CHANGES_SQL = f"""
WITH {RANGES}, {DUAL_STACK_RANGES}, {_SEEN}
SELECT o.country AS old_country, n.country AS new_country, count(*) AS addresses, sum(o.events)::BIGINT AS events,
       count(*) FILTER (o.country IS DISTINCT FROM n.country OR o.region IS DISTINCT FROM n.region
                        OR o.city IS DISTINCT FROM n.city) AS moved_addresses
FROM ({geolocation_sql("seen")}) o JOIN ({geolocation_sql("seen", "wide_ranges")}) n USING (ip)
GROUP BY ALL"""
