"""Synthetic e-commerce dataset with a high density of edge cases and invalid records.

Values are drawn from short lists, so ties, duplicates and time gaps exactly at a threshold are common.
All data is generated for the tests, including the e-mail addresses and the corrupted payloads and pages.
"""

from functools import cache
from ipaddress import ip_address
from random import Random

from cartwake.functions.time import DAY, HOUR, WEEK
from tests.building import NEW_YEAR_EPOCH, make_message

EVENT_GAPS_SECONDS = (
    0,
    0,
    1,
    2,
    30,
    59,
    60,
    600,
    1799,
    1800,
    1801,
    HOUR,
    HOUR + 1,
    DAY,
    DAY + 1,
    WEEK,
    WEEK + 1,
)
BAD_TIMESTAMPS = (None, 0, -5, 1, 2**31 - 1, 2**31, NEW_YEAR_EPOCH * 1000)
ROOT_IDS = (
    None,
    None,
    "",
    "1",
    "1",
    "2",
    "3",
    "4",
    "5",
    "0",
    "007",
    " 2\xa0",
    "+3",
    "-4",
    "7.0",
    "x",
    "٣",
    "9" * 20,
)
PRICES = (
    None,
    "",
    "10",
    "12.5",
    "1,234.56",
    "1.234,56",
    "1'234.56",
    "€ 1\xa0234,5",
    "1.250",
    "-3,00",
    "5.-",
    "free",
)
CURRENCIES = (None, "", "EUR", "EUR", "USD", "€", " EUR")
URLS = (
    None,
    "",
    "https://shop.example/a",
    "HTTP://SHOP.example:80/b",
    "https://ads.example?x",
    "ftp://x",
    "http://",
)
AGENTS = (
    None,
    "",
    " ",
    "???",
    "Mozilla/5.0 (Windows NT 6.1; Win64; Touch) Chrome/120.0.1.7 Safari/537.36",
    "Mozilla/5.0 (Windows NT 10.0) Chrome/120.0.1 Safari/537.36 Edg/ Edg/120",
    "Mozilla/5.0 (iPad; CPU OS 16_6_1_2 like Mac OS X) Version/16.6 Mobile/15E148 Safari/604.1",
    "Mozilla/5.0 (iPhone; like Mac OS X; OS 17) CriOS/119. Version/1",
    "Mozilla/5.0 (Linux; Android 13; SM-G991B Build/TP1A; wv) Chrome/119.0.3 Mobile Safari/537.36",
    "Mozilla/5.0 (Linux; Android; ) SamsungBrowser/23 OPR/x",
    "Mozilla/5.0 (Linux; Android 6.0.1; Nexus 5X) Chrome/1 Mobile (compatible; ExampleBOT/2.1; spider/3)",
    "Mozilla/5.0 (X11; CrOS x86_64 1.2) Firefox/121.0 robots/1",
    "Linux; Android 9; Téléphone 📱\nzwei",
    "Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15) Version/17 9cRaWlEr/",
)
IP_ADDRESSES = (
    *(f"10.0.{block}.{host}" for block in (0, 63, 64, 200) for host in (0, 9, 10, 255)),
    *(
        None,
        "",
        " 10.0.0.9\t",
        "10.0.0.09",
        "10.0.0",
        "11.0.0.1",
        "255.255.255.255",
        "0.0.0.0",
        "10.0.0.9:80",
    ),
    *(
        "::10.0.0.9",
        "::ffff:10.0.0.9",
        "::A00:9%eth0",
        "::1:0:0",
        "2001:db8::1",
        "2001:DB8:0:0:0:0:0:ffff",
        ":::",
    ),
)
HTML_PAGES = (
    None,
    "",
    '<h1 class="page-title"><span class="base"> Ring &amp; <b>Box</b>&nbsp;</span></h1>',
    "<H1 CLASS=page-title><img><SPAN class='x base'>Ohrring 💍</SPAN></H1>",
    '<!-- <h1 class="page-title"><span class="base">Hidden</span></h1> --><h1>Sold out</h1>',
)


def _generate_optional_list(random: Random, factory, max_length: int) -> list | None:
    return random.choice(
        [None, [factory(random) for _ in range(random.randint(0, max_length))]]
    )


def _generate_item_option(random: Random) -> dict | None:
    label = random.choice((None, "", "alloy", " Alloy\xa0", "diamond", "STONE", "size"))
    return random.choice(
        (
            None,
            {},
            *[{"option_label": label, "value_label": random.choice(("", "red", "Red"))}]
            * 4,
        )
    )


def _generate_cart_item(random: Random) -> dict | None:
    populated_item = {
        "product_id": random.choice((None, 0, 1, 1, 2, 3, 4, 5, 7, -4, *range(10, 22))),
        "amount": random.choice((None, 0, -1, 1, 1, 2)),
        "price": random.choice(PRICES),
        "currency": random.choice((None, *CURRENCIES)),
        "option": _generate_optional_list(random, _generate_item_option, 3),
    }
    return random.choice(
        (None, {}, {"price": "", "option": [{}]}, {"amount": 0}, *[populated_item] * 12)
    )


def _generate_page_option(random: Random) -> dict | None:
    names = random.sample(
        ("alloy", "stone", "category id", "Kollektion", "option_label", "value_label"),
        4,
    )
    return random.choice(
        (
            None,
            {},
            *[{name: random.choice((None, "", " ", "red", "alloy")) for name in names}]
            * 3,
        )
    )


def _generate_event(random: Random, device_id: str | None, timestamp: int) -> dict:
    choice = random.choice
    return {
        "api_version": choice((None, "", "1.0", "1.0")),
        "collection": choice((None, "", "product_page", "order_placed")),
        "store_id": choice((None, "", "1", "1", "1", "2")),
        "time_stamp": timestamp if random.random() < 0.95 else choice(BAD_TIMESTAMPS),
        "local_time": choice(
            (
                None,
                "",
                "2024-09-29 02:30:00",
                "2023-02-29 10:00:00",
                "2024-01-01T10:00:00",
                "x",
            )
        ),
        "device_id": device_id,
        "user_id_db": choice((None, "", *[None] * 30, f"u{random.randrange(60)}")),
        "email_address": choice(
            (
                None,
                " ",
                *[None] * 30,
                choice((" A", "a", "b")) + f"{random.randrange(20)}@x.example",
            )
        ),
        "ip": choice(IP_ADDRESSES),
        "user_agent": choice(AGENTS),
        "current_url": choice(URLS),
        "referrer_url": choice((*URLS, *[None] * 8)),
        "key_search": choice(
            (None, None, None, "", "　", "Red  Ring", " red\xa0ring ", "ÖHRRING")
        ),
        "product_id": choice(ROOT_IDS),
        "viewing_product_id": choice(ROOT_IDS),
        "recommendation_product_id": choice((*ROOT_IDS, *[None] * 10)),
        "recommendation_clicked_position": choice((None, 0, 1, 2)),
        "order_id": choice((None, None, random.randrange(60))),
        "cart_products": _generate_optional_list(random, _generate_cart_item, 5),
        "option": _generate_optional_list(random, _generate_page_option, 2),
        "price": choice(PRICES),
        "currency": choice(CURRENCIES),
        "is_paypal": choice((None, False, True)),
    }


def _generate_events(random: Random, events_per_device: int) -> list[dict]:
    events = []
    for device_id in (None, "", "ü", *(f"d{i}" for i in range(17))):
        timestamp = NEW_YEAR_EPOCH + random.randrange(8) * WEEK
        for _ in range(events_per_device):
            timestamp += random.choice(EVENT_GAPS_SECONDS)
            events.append(_generate_event(random, device_id, timestamp))
    # Add skew: one bot sends a third of all events, in a burst that spans midnight.
    events += [
        _generate_event(
            random, "robot", NEW_YEAR_EPOCH + DAY + random.randint(-150, 150)
        )
        for _ in range(len(events) // 2)
    ]
    return random.sample(events, len(events))


def _generate_messages(random: Random) -> list[dict]:
    malformed_payloads = (
        None,
        b"",
        b" ",
        b"null",
        b"[{}]",
        b"\xff\xfe",
        b'{"ip":"10.0',
        b"{}",
        b"{'ip':'10.0.0.9'}",
    )
    schema_drift = (
        {"utm_source": "mail"},
        {"option": {"alloy": "red"}},
        {"order_id": "12"},
        {"Ip": 1.5},
        {"product_id": 2},
    )
    payloads = [
        event | random.choice((*schema_drift, *[{}] * 30))
        for event in _generate_events(random, 30)
    ]
    payloads += [
        *malformed_payloads,
        *malformed_payloads,
        *random.choices(payloads, k=40),
    ]
    offsets, messages = {0: -1, 1: 2**33, 2: 60}, []
    for payload in random.sample(payloads, len(payloads)):
        partition = random.choice((0, 0, 1, 2))
        offsets[partition] += random.choice((1, 1, 1, 1, 2, 64, 65))
        messages.append(
            make_message(
                offsets[partition],
                payload,
                partition,
                NEW_YEAR_EPOCH + DAY + HOUR + random.random(),
            )
        )
    return messages


def _generate_ip_ranges(random: Random, bounds: list[int]) -> list[tuple]:
    names = (None, "", "-", "NA", "None", 'Côte, "d"', "Ab")
    return [
        (
            *sorted(random.choices(bounds, k=2)),
            *random.choices(names, k=4),
            random.choice((None, 1.5, -2.0)),
            3.25,
        )
        for _ in range(25)
    ]


def _format_csv_line(cells: tuple) -> str:
    return ",".join(
        "" if cell is None else '"' + str(cell).replace('"', '""') + '"'
        for cell in cells
    )


@cache
def awkward_tables(seed: int = 7) -> dict[str, list]:
    """Generate edge-case rows for every input table, keyed by table name."""
    random = Random(seed)
    choice = random.choice
    bronze_events = [
        {"event_id": 2 * i - 100, **event}
        for i, event in enumerate(_generate_events(random, 50))
    ]
    new_events = [
        {"event_id": 2**40 + i, **event}
        for i, event in enumerate(_generate_events(random, 10))
    ]
    staged_events = [
        {"batch_id": random.randrange(5), **event}
        for event in new_events + bronze_events[:50]
    ]

    ipv4_bounds = [
        int(ip_address(address)) + offset
        for address in IP_ADDRESSES[:16]
        for offset in (-1, 0, 1)
    ] + [2**32 + 5]
    ipv6_bounds = [
        int(ip_address("2001:db8::")) + offset for offset in (0, 1, 2, 0xFFFF)
    ] * 6 + [2**128 - 1]
    ranges = [
        *_generate_ip_ranges(random, ipv4_bounds),
        (None, 5),
        (5, None),
        (9, 3, "XX", "Reversed"),
        (0, 0, "ZZ", "Zero"),
    ]
    range_lines = [
        *map(_format_csv_line, _generate_ip_ranges(random, ipv4_bounds + ipv6_bounds)),
        *(
            "",
            "\xa0",
            "1,2,a,b,c,d,NaN,1e999",
            "003,4,,,,,.5,-1.",
            "2,1,a,b,c,d,1,2",
            f"1,{2**128},a,b,c,d,1,2",
        ),
        *(
            "1,2,a",
            "1,2,a,b,c,d,1,2,3",
            '1,2,a"b,b,c,d,1,2',
            '1,2,"a,b,c,d,1,2',
            "-1,2,a,b,c,d,1,2",
            ",2,a,b,c,d,1,2",
        ),
    ]

    urls = [f"https://shop.example/{i}" for i in range(30)]
    product_names = (None, None, "", "", "", "", " ", "Ring", "ring", "Ärmband")
    flags = (None, False, True)
    product_ids = (None, *range(25))
    return {
        "bronze_events": bronze_events
        + random.choices(bronze_events, k=100)
        + bronze_events[:1] * 200,
        "staged_events": staged_events + random.choices(staged_events, k=30),
        "topic_messages": _generate_messages(random),
        "product_catalog": [
            (
                choice(product_ids),
                choice((None, "", *urls)),
                choice(flags),
                choice(product_names),
            )
            for _ in product_ids * 3
        ],
        "crawl_results": [
            (choice((*product_ids, 99)), choice(product_names), choice(flags))
            for _ in range(20)
        ],
        "page_responses": [
            (
                url,
                attempt,
                choice((None, 200, 200, 200, 301, 403, 404, 429, 500)),
                choice(HTML_PAGES),
            )
            for url in urls[3:]
            for attempt in random.sample(range(5), 3)
        ],
        "ip_list": list(enumerate(address or " " for address in IP_ADDRESSES * 2)),
        "ip_ranges": ranges + ranges[:3],
        "ip_range_lines": list(enumerate(range_lines + range_lines[:3])),
    }
