"""Tests for IP geolocation from DataFrames and text files."""

import csv
from ipaddress import ip_address
from random import Random

import pytest

from cartwake import schemas
from cartwake.operators.address_files import parse_range_lines
from cartwake.operators.geo import RangeIndex
from cartwake.plans.locate import (
    active_edition_path,
    export_locations,
    load_range_lines,
    read_range_index,
)
from cartwake.session import configured
from cartwake.sources.text_files import read_lines
from tests.building import make_df
from tests.comparing import to_multiset, get_plan


def reference_city_lookup(
    ip_number: int, ranges: list[tuple], *, include_start: bool = True
) -> str | None:
    """Look up a city by linear scan, using the range with the closest preceding start (narrowest on ties)."""
    candidates = [row for row in ranges if row[0] < ip_number + include_start]
    best = min(candidates, key=lambda row: (-row[0], *row[1:]), default=None)
    return best[5] if best and ip_number <= best[1] else None


def generate_ip_ranges(bits: int) -> tuple[list[tuple], list[int]]:
    """Generate ranges of varying width, often nested or sharing a start, and IP numbers at and next to their bounds."""
    rng = Random(bits)
    starts = [rng.getrandbits(rng.randint(1, bits)) for _ in range(150)]
    ranges = []
    for i, start in enumerate(rng.choices(starts, k=300)):
        end = min(start + rng.getrandbits(rng.randrange(bits)), 2**bits - 1)
        ranges.append(
            (start, end, "code", "country", "region", f"city {i:03}", 1.0, 2.0)
        )
    ip_numbers = {
        bound + delta for row in ranges for bound in row[:2] for delta in (-1, 0, 1)
    }
    return ranges, [ip for ip in ip_numbers if 0 <= ip < 2**bits]


def assert_cities(spark, index: RangeIndex, city_by_ip: dict[int, str | None]) -> None:
    expected = [(str(ip_address(ip)), city) for ip, city in city_by_ip.items()]
    addresses_df = make_df(spark, [row[:1] for row in expected], "ip string")
    assert to_multiset(index.locate(addresses_df).select("ip", "city")) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {"spark.cartwake.broadcastLimitBytes": "0"}],
    ids=["broadcast", "shuffle"],
)
def test_index_matches_linear_scan(spark, settings):
    ranges, ip_numbers = generate_ip_ranges(32)
    with configured(spark, settings):
        index = RangeIndex.of_ranges(make_df(spark, ranges, schemas.IP_RANGES))
        assert_cities(
            spark, index, {ip: reference_city_lookup(ip, ranges) for ip in ip_numbers}
        )


def test_index_supports_exclusive_range_start(spark):
    ranges, ip_numbers = generate_ip_ranges(32)
    index = RangeIndex.of_ranges(
        make_df(spark, ranges, schemas.IP_RANGES), include_start=False
    )
    assert_cities(
        spark,
        index,
        {
            ip: reference_city_lookup(ip, ranges, include_start=False)
            for ip in ip_numbers
        },
    )


def test_dual_stack_index_preserves_128_bit_precision(spark):
    ranges, ip_numbers = generate_ip_ranges(128)
    lines_df = make_df(
        spark,
        enumerate(",".join(map(str, row)) for row in ranges),
        schemas.NUMBERED_LINES,
    )
    index = RangeIndex.of_hex_ranges(parse_range_lines(lines_df))
    assert_cities(
        spark, index, {ip: reference_city_lookup(ip, ranges) for ip in ip_numbers}
    )


@pytest.mark.parametrize("bits", [32, 128])
def test_stored_index_lookup_does_not_sort_ranges_again(spark, lake, bits):
    ranges, ip_numbers = generate_ip_ranges(bits)
    lines_df = make_df(
        spark,
        enumerate(",".join(map(str, row)) for row in ranges),
        schemas.NUMBERED_LINES,
    )
    load_range_lines(lines_df, lake, dual_stack=bits > 32)
    index = read_range_index(spark, active_edition_path(lake))
    assert "Window" not in get_plan(
        index.locate(make_df(spark, [("0.0.0.1",)], "ip string"))
    )
    assert_cities(
        spark, index, {ip: reference_city_lookup(ip, ranges) for ip in ip_numbers}
    )


def test_stale_index_is_not_used(spark, lake):
    load_range_lines(
        make_df(spark, [(0, "1,2,a,b,c,old,1,2")], schemas.NUMBERED_LINES),
        lake,
        dual_stack=False,
    )
    lake["ip_ranges"].replace(
        make_df(spark, [(2, 3, "a", "b", "c", "new", 1.0, 2.0)], schemas.IP_RANGES)
    )
    assert_cities(
        spark,
        read_range_index(spark, active_edition_path(lake)),
        {1: None, 2: "new", 3: "new"},
    )


def test_invalid_range_lines_are_quarantined_with_raw_text(spark, lake):
    lines = ['1,2,NA,"A, ""B""",-,None,1.5,north', " ", "2,1,a,b,c,d,1,2", "1,2,a"]
    load_range_lines(make_df(spark, enumerate(lines), schemas.NUMBERED_LINES), lake)
    valid_row = (0, f"{1:032x}", f"{2:032x}", "NA", 'A, "B"', "-", "None", 1.5, None)
    assert to_multiset(lake["dual_stack_ranges"].read()) == to_multiset([valid_row])
    assert to_multiset(lake["quarantined_range_lines"].read()) == to_multiset(
        [(2, lines[2]), (3, lines[3])]
    )


@pytest.mark.parametrize("broken", ['20,29,AA,"Open,b,c,1,2', '"20","29","AA","Cut'])
def test_unclosed_quote_does_not_affect_other_lines(spark, lake, tmp_path, broken):
    # The malformed lines are synthetic test data.
    lines = [
        f'"{10 * n}","{10 * n + 9}","AA","Aland","",,"1.5","2"' if n != 2 else broken
        for n in range(1000)
    ]
    (tmp_path / "ranges.csv").write_text("\n".join(lines))
    load_range_lines(
        read_lines(spark, str(tmp_path / "ranges.csv")), lake, dual_stack=False
    )
    expected = (
        (10 * n, 10 * n + 9, "AA", "Aland", "", None, 1.5, 2)
        for n in range(1000)
        if n != 2
    )
    assert to_multiset(lake["ip_ranges"].read()) == to_multiset(expected)
    assert to_multiset(lake["quarantined_range_lines"].read()) == to_multiset(
        [(2, broken)]
    )


def test_last_loaded_edition_is_active(spark, lake):
    lines_df = make_df(spark, [(0, "1,2,a,b,c,d,1,2")], schemas.NUMBERED_LINES)
    for dual_stack in (True, False, True):
        load_range_lines(lines_df, lake, dual_stack=dual_stack)
        assert active_edition_path(lake) == lake.path(
            "dual_stack_ranges" if dual_stack else "ip_ranges"
        )


@pytest.mark.parametrize("dual_stack", [False, True])
def test_export_writes_standard_csv_and_rerun_replaces_it(spark, tmp_path, dual_stack):
    ranges_path = tmp_path / "ranges.csv"
    addresses_path = tmp_path / "addresses.txt"
    output_dir = tmp_path / "out"
    ranges_path.write_bytes(
        '"1","9","NA","Côte, ""d""","-","None","1.5","-2.25"\r\n'.encode()
    )
    addresses_path.write_bytes(
        "0.0.0.1\r\n\n\xa0\n\t0.0.0.1\xa0\n0.0.0.10\nnot, an address".encode()
    )
    for _ in range(2):
        export_locations(
            spark,
            str(ranges_path),
            str(addresses_path),
            str(output_dir),
            dual_stack=dual_stack,
        )

    exported_df = spark.read.csv(str(output_dir), header=True)
    assert (len(exported_df.columns), exported_df.count()) == (6, 4)
    assert len(list(output_dir.glob("_replaced-*/*.csv"))) == len(
        list(output_dir.glob("*.csv"))
    )
    files = [
        list(csv.reader(file.read_text("utf-8").splitlines()))
        for file in output_dir.glob("*.csv")
    ]
    assert {tuple(rows[0]) for rows in files} == {
        ("ip", "country", "region", "city", "latitude", "longitude")
    }
    matched_row = ("0.0.0.1", 'Côte, "d"', "-", "None", "1.5", "-2.25")
    empty_location = [""] * 5
    expected = [
        matched_row,
        matched_row,
        ("0.0.0.10", *empty_location),
        ("not, an address", *empty_location),
    ]
    assert to_multiset(row for rows in files for row in rows[1:]) == to_multiset(
        expected
    )
