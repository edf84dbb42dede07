"""Shared common table expressions (CTEs) used to build the DuckDB reference queries.

They implement the rules as directly as possible, using sorts, as-of joins and self-joins, and share no logic
with the operators they validate.
"""

from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

from cartwake.schemas import EVENT, PAGE_OPTION_FIELDS

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({strip_sql(expr)}, '[+-]?[0-9]+') THEN try_cast({strip_sql(expr)} AS BIGINT) END"


def money_sql(total: str) -> str:
    return f"coalesce({total}, 0)::DECIMAL(38, 2)"


def _json_parts(value: str, data_type: StructType) -> list[tuple[str, str, DataType]]:
    return [
        (field.name, f"""json_extract({value}, '$."{field.name}"')""", field.dataType)
        for field in data_type
    ]


def _from_json_sql(value: str, data_type: DataType, item_var: str = "i") -> str:
    match data_type:
        case StringType():
            return f"json_extract_string({value}, '$')"
        case BooleanType():
            return f"CASE WHEN json_type({value}) = 'BOOLEAN' THEN try_cast({value} AS BOOLEAN) END"
        case ArrayType(elementType=element_type):
            parsed_item = _from_json_sql(item_var, element_type, item_var + "i")
            items = f"list_transform(json_extract({value}, '$[*]'), lambda {item_var}: {parsed_item})"
            return f"CASE WHEN json_type({value}) = 'ARRAY' THEN {items} END"
        case StructType():
            fields = (
                f"'{name}': {_from_json_sql(expr, dtype, item_var)}"
                for name, expr, dtype in _json_parts(value, data_type)
            )
            return f"CASE WHEN json_type({value}) = 'OBJECT' THEN {{{', '.join(fields)}}} END"
        case _:
            return f"CASE WHEN json_type({value}) LIKE '%INT' THEN try_cast({value} AS INTEGER) END"


def _type_mismatch_sql(value: str, data_type: DataType, item_var: str = "i") -> str:
    match data_type:
        case ArrayType(elementType=element_type):
            is_mismatch = _type_mismatch_sql(item_var, element_type, item_var + "i")
            mismatches = f"list_filter(json_extract({value}, '$[*]'), lambda {item_var}: {is_mismatch})"
            return (
                f"json_type({value}) NOT IN ('ARRAY', 'NULL') OR len({mismatches}) > 0"
            )
        case StructType():
            field_checks = (
                _type_mismatch_sql(expr, dtype, item_var)
                for _, expr, dtype in _json_parts(value, data_type)
            )
            return f"json_type({value}) NOT IN ('OBJECT', 'NULL') OR {' OR '.join(field_checks)}"
        case StringType():
            return "false"
        case _:
            return f"(json_type({value}) <> 'NULL' AND {_from_json_sql(value, data_type)} IS NULL)"


def clean_events_sql(source: str) -> str:
    """Build a query that cleans the event fields of `source`."""
    string_columns = ", ".join(
        f"nullif({f.name}, '') AS {f.name}"
        for f in EVENT
        if isinstance(f.dataType, StringType)
    )
    page_option = ", ".join(
        f"""'{name}': nullif(o."{name}", '')""" for name in PAGE_OPTION_FIELDS
    )
    page_values = ", ".join(f'o."{name}"' for name in PAGE_OPTION_FIELDS)
    return f"""
        SELECT * REPLACE (
            {string_columns},
            nullif(list_filter(
                list_transform("option", lambda o: {{{page_option}}}),
                lambda o: coalesce({page_values}) IS NOT NULL), []) AS "option",
            nullif(list_filter(
                list_transform(cart_products, lambda i: {{
                    'amount': i.amount,
                    'currency': nullif(i.currency, ''),
                    'option': nullif(list_filter(
                        list_transform(i."option", lambda o: {{
                            'option_id': o.option_id, 'option_label': nullif(o.option_label, ''),
                            'value_id': o.value_id, 'value_label': nullif(o.value_label, '')}}),
                        lambda o: concat(o.option_id, o.option_label, o.value_id, o.value_label) <> ''), []),
                    'price': nullif(i.price, ''),
                    'product_id': i.product_id}}),
                lambda i: concat(i.amount, i.currency, i.price, i.product_id) <> '' OR i."option" IS NOT NULL), [])
            AS cart_products)
        FROM {source}"""


# DuckDB only parses strict JSON in valid UTF-8, so replace invalid bytes and single quotes first.
PARSED = rf"""
decoded AS (
    SELECT *, decode(regexp_replace(payload::VARCHAR, '\\x(C[01]|F[5-9A-F])', '\\xEF\\xBF\\xBD', 'g')::BLOB,
                     'replace') AS raw
    FROM topic_messages),
requoted AS (SELECT *, if(starts_with(raw, '{{'''), replace(raw, '''', '"'), raw) AS text FROM decoded),
objects AS MATERIALIZED (
    SELECT msg_partition, msg_offset, msg_time, payload,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*[{{]') THEN text END AS doc
    FROM requoted),
parsed AS (
    SELECT *, {", ".join(f'{_from_json_sql(expr, dtype)} AS "{name}"' for name, expr, dtype in _json_parts("doc", EVENT))},
           CASE WHEN doc IS NULL THEN 'malformed' WHEN {_type_mismatch_sql("doc", EVENT)} THEN 'partial' ELSE 'ok' END
           AS parse_status
    FROM objects)"""

MESSAGES = f"""{PARSED},
messages AS ({clean_events_sql("parsed")}),
timed AS (
    SELECT * REPLACE ({integer_sql("product_id")} AS product_id), make_timestamp(time_stamp * 1000000::BIGINT) AS event_time
    FROM messages WHERE time_stamp > 0)"""


def silver_sql(source: str) -> str:
    """Build a query that cleans, casts and deduplicates the events in `source` with a valid timestamp."""
    return f"""
        SELECT DISTINCT ON (event_id) * REPLACE ({integer_sql("product_id")} AS product_id),
               product_id AS product_id_text, make_timestamp(time_stamp * 1000000) AS event_time,
               coalesce(user_id_db, email_address, device_id) AS customer
        FROM ({clean_events_sql(source)}) WHERE time_stamp BETWEEN 1 AND 2147483647"""


SILVER = f"silver AS ({silver_sql('bronze_events')})"

EVENT_COLUMNS = ", ".join(f'"{field.name}"' for field in EVENT)

# Quotes inside JSON strings are always escaped, so these patterns can only match actual null fields.
RECORD_JSON = rf"""regexp_replace(
    regexp_replace(to_json(struct_pack({EVENT_COLUMNS}))::VARCHAR, ',"[\w ]+":null', '', 'g'),
    '[{{]"[\w ]+":null,?', '{{', 'g') AS record_json"""


def price_sql(expr: str) -> str:
    """Build an expression that parses a price string into a decimal."""
    cleaned = f"rtrim(regexp_replace({expr}, '[^0-9.,]', '', 'g'), '.,')"
    scale = f"length(regexp_extract({cleaned}, '[.,]([0-9][0-9]?)$', 1))"
    digits = f"try_cast(nullif(regexp_replace({cleaned}, '[.,]', '', 'g'), '') AS DECIMAL(30, 0))"
    sign = f"if(regexp_matches({expr}, '^[^0-9]*-'), -1, 1)"
    return f"try_cast({digits} * ({sign} * [1.00, 0.10, 0.01][{scale} + 1])::DECIMAL(3, 2) AS DECIMAL(18, 2))"


def order_lines_sql(
    source: str, order_by: str = "time_stamp DESC, event_id DESC"
) -> str:
    """Build a query that explodes the latest typed event for each order in `source` into order lines."""
    return f"""
        SELECT * REPLACE (item.product_id::BIGINT AS product_id, coalesce(item.currency, currency) AS currency,
                          item."option" AS "option"),
               event_time::DATE AS order_day, {{'store': store_id, 'id': order_id}} AS order_key, item.amount AS amount,
               {price_sql("item.price")} AS unit_price,
               (unit_price::DECIMAL(38, 2) * item.amount)::DECIMAL(38, 2) AS revenue
        FROM (
            SELECT *, unnest(cart_products) AS item, unnest(range(len(cart_products)))::INTEGER AS line_no
            FROM (SELECT * FROM {source} WHERE order_id IS NOT NULL AND cart_products IS NOT NULL
                  QUALIFY row_number() OVER (PARTITION BY store_id, order_id ORDER BY {order_by}) = 1))"""


LINES = f"{SILVER}, lines AS ({order_lines_sql('silver')})"
MESSAGE_LINES = f"{MESSAGES}, lines AS ({order_lines_sql('timed', 'time_stamp DESC, msg_partition DESC, msg_offset DESC')})"
ORDERS_AND_REVENUE = (
    f"count(DISTINCT order_key) AS orders, {money_sql('sum(revenue)')} AS revenue"
)
UNITS_AND_REVENUE = (
    f"coalesce(sum(amount), 0)::BIGINT AS units, {money_sql('sum(revenue)')} AS revenue"
)

PRODUCTS = """
products AS (
    SELECT product_id, max(nullif(current_url, '')) AS current_url, coalesce(bool_or(is_crawl), false) AS is_crawl,
           max(nullif(product_name, '')) AS product_name, count(*) AS catalog_rows
    FROM product_catalog WHERE product_id IS NOT NULL GROUP BY product_id)"""


def customers_sql(source: str) -> str:
    """Build a query that aggregates the typed events in `source` by customer. Expects their order lines in `lines`."""
    return f"""
        SELECT customer, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS events,
               count(DISTINCT device_id) AS devices,
               last(email_address ORDER BY time_stamp, event_id) FILTER (email_address IS NOT NULL) AS email_address,
               last(store_id ORDER BY time_stamp, event_id) FILTER (store_id IS NOT NULL) AS store_id,
               (SELECT count(DISTINCT order_key) FROM lines WHERE lines.customer = {source}.customer) AS orders
        FROM {source} WHERE customer IS NOT NULL GROUP BY customer"""


def mentions_sql(source: str, keys: str) -> str:
    """Build a query that extracts the products referenced by the cleaned events in `source`."""
    return f"""
        SELECT * FROM (
            SELECT {keys}, unnest(range(len(cart_products)))::INTEGER AS item_pos, 'cart' AS origin,
                   unnest(cart_products).product_id::BIGINT AS product_id, current_url
            FROM {source}
            UNION ALL
            SELECT {keys}, 0, 'root', {integer_sql("product_id")}, current_url FROM {source} WHERE cart_products IS NULL)
        WHERE current_url IS NOT NULL AND if(origin = 'cart', product_id <> 0, product_id IS NOT NULL)"""


_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def numbered(source: str) -> str:
    """Build a query that parses the `ip` column of `source`, adding `ip_version` and `ip_hex`."""
    return rf"""
        WITH texts AS (SELECT *, {strip_sql("ip")} AS bare FROM {source}),
        bodies AS (SELECT *, if(contains(bare, ':'), regexp_replace(bare, '%[^%/]+$', ''), bare) AS body FROM texts),
        tails AS (
            SELECT *, CASE WHEN regexp_matches(body, '(^|:){_OCTET}(\.{_OCTET}){{3}}$') THEN
                list_transform(string_split(string_split(body, ':')[-1], '.'),
                               lambda o: printf('%02x', try_cast(o AS INTEGER)))
                END AS octets
            FROM bodies),
        sides AS (
            SELECT *, list_transform(string_split(lower(CASE
                WHEN octets IS NULL THEN body
                ELSE coalesce(nullif(regexp_extract(body, '(?s)^.*:'), ''), '::')
                     || octets[1] || octets[2] || ':' || octets[3] || octets[4] END), '::'),
                lambda side: if(side = '', [], string_split(side, ':'))) AS side
            FROM tails),
        expanded AS (
            SELECT *, CASE WHEN len(side) = 1 THEN side[1]
                WHEN len(side) = 2 AND len(flatten(side)) < 8
                THEN side[1] || list_transform(range(8 - len(flatten(side))), lambda n: '0') || side[2] END AS hextets
            FROM sides)
        SELECT * EXCLUDE (bare, body, octets, side, hextets),
               CASE WHEN regexp_full_match(array_to_string(hextets, ':'), '([0-9a-f]{{1,4}}:){{7}}[0-9a-f]{{1,4}}')
                    THEN array_to_string(list_transform(hextets, lambda h: lpad(h, 4, '0')), '') END AS ip_hex,
               CASE WHEN ip_hex IS NOT NULL THEN if(contains(bare, ':'), 6, 4) END AS ip_version
        FROM expanded"""


RANGES = """
best_ranges AS (
    SELECT * FROM ip_ranges WHERE ip_from <= ip_to
    QUALIFY row_number() OVER (
        PARTITION BY ip_from
        ORDER BY ip_to, country_code, country_name, region_name, city_name, latitude, longitude) = 1),
ranges AS (SELECT printf('%032x', ip_from) AS from_hex, printf('%032x', ip_to) AS to_hex, * FROM best_ranges)"""

_CSV_CELL = '("(?:[^"]|"")*"|[^,"]*)'
_COORDINATE = r"""CASE WHEN regexp_full_match({0}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END"""
DUAL_STACK_RANGES = f"""
cells AS (
    SELECT line_no, CASE WHEN regexp_full_match(line, '{",".join([_CSV_CELL] * 8)}') THEN list_transform(
        regexp_extract_all(line || ',', '{_CSV_CELL},', 1),
        lambda c: nullif(if(c LIKE '"%', replace(c[2:-2], '""', '"'), c), '')) END AS any_cell
    FROM ip_range_lines WHERE {strip_sql("line")} <> ''),
checked AS (
    SELECT line_no, coalesce(regexp_full_match(any_cell[1] || any_cell[2], '[0-9]+')
                    AND try_cast(any_cell[1] AS UHUGEINT) <= try_cast(any_cell[2] AS UHUGEINT), false) AS is_valid,
           if(is_valid, any_cell, NULL) AS cell
    FROM cells),
scanned AS (
    SELECT line_no, is_valid,
           lpad(lower(hex(cell[1]::UHUGEINT)), 32, '0') AS from_hex,
           lpad(lower(hex(cell[2]::UHUGEINT)), 32, '0') AS to_hex,
           cell[3] AS country_code, cell[4] AS country_name, cell[5] AS region_name, cell[6] AS city_name,
           {_COORDINATE.format("cell[7]")} AS latitude, {_COORDINATE.format("cell[8]")} AS longitude
    FROM checked),
wide_ranges AS (
    SELECT * FROM scanned WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY from_hex ORDER BY to_hex, line_no) = 1)"""


def geolocation_sql(source: str, ranges: str = "ranges") -> str:
    """Build a query that geolocates each row of `source` by its `ip`."""
    geo_columns = (
        f"if(hit, nullif(r.{name}_name, ''), NULL) AS {name}"
        for name in ("country", "region", "city")
    )
    return f"""
        SELECT a.*, a.ip_hex <= r.to_hex AS hit, {", ".join(geo_columns)},
               if(hit, r.latitude, NULL) AS latitude, if(hit, r.longitude, NULL) AS longitude
        FROM ({numbered(source)}) a ASOF LEFT JOIN {ranges} r ON a.ip_hex >= r.from_hex"""


def user_agent_attributes_sql(source: str) -> str:
    """Build a query that adds all parsed `user_agent` attributes to the rows of `source`."""

    def substring_after(token: str) -> str:
        return f"if(contains(ua, {token}), substr(ua, strpos(ua, {token}) + length({token})), '')"

    return rf"""
        WITH tokens AS (
            SELECT *, nullif(user_agent, '') AS ua,
                list_filter(regexp_extract_all(ua, '[A-Za-z]+/'),
                    lambda t: regexp_matches(lower(t), '(bot|spider|crawler)/'))[1] AS crawler,
                coalesce(crawler, list_filter(
                    ['Edg/', 'OPR/', 'SamsungBrowser/', 'CriOS/', 'Firefox/', 'Chrome/', 'Version/'],
                    lambda t: contains(user_agent, t) AND (t <> 'Version/' OR contains(user_agent, 'Safari/')))[1])
                    AS token,
                list_filter(['Windows NT', 'iPhone', 'iPad', 'Android', 'CrOS', 'Mac OS X', 'Linux'],
                    lambda t: contains(user_agent, t))[1] AS os_token,
                replace(list_filter(['iPhone', 'iPad', 'Macintosh'],
                    lambda t: contains(user_agent, t))[1], 'intosh', '') AS apple,
                nullif(split_part(regexp_extract({substring_after("'Linux; Android'")}, '; ([^;)]*)', 1), ' Build/', 1), '')
                    AS android
            FROM {source}),
        named AS (
            SELECT *,
                CASE WHEN crawler IS NOT NULL THEN rtrim(crawler, '/') WHEN ua IS NOT NULL THEN CASE token
                    WHEN 'Edg/' THEN 'Edge' WHEN 'OPR/' THEN 'Opera' WHEN 'SamsungBrowser/' THEN 'Samsung Internet'
                    WHEN 'CriOS/' THEN 'Chrome Mobile iOS'
                    WHEN 'Firefox/' THEN if(contains(ua, 'Mobile'), 'Firefox Mobile', 'Firefox')
                    WHEN 'Chrome/' THEN if(contains(ua, 'Mobile'), 'Chrome Mobile', 'Chrome')
                    WHEN 'Version/' THEN if(contains(ua, 'Mobile'), 'Mobile Safari', 'Safari')
                    ELSE 'Other' END END AS browser_family,
                if(ua IS NULL, NULL, regexp_extract({substring_after("token")}, '^[0-9]+(\.[0-9]+){{0,2}}')) AS browser_version,
                CASE WHEN ua IS NOT NULL THEN CASE os_token WHEN 'Windows NT' THEN 'Windows' WHEN 'iPhone' THEN 'iOS'
                    WHEN 'iPad' THEN 'iOS' WHEN 'CrOS' THEN 'Chrome OS'
                    ELSE coalesce(os_token, 'Other') END END AS os_family,
                replace(regexp_extract({substring_after("if(os_token LIKE 'iP%', ' OS', os_token)")},
                    '^ ([0-9]+([._][0-9]+){{0,2}})', 1), '_', '.') AS os_number
            FROM tokens)
        SELECT * EXCLUDE (ua, crawler, token, os_token, apple, android, os_number), md5(ua) AS user_agent_id,
            CASE WHEN os_family IN ('Chrome OS', 'Linux', 'Other') THEN ''
                 WHEN os_family = 'Windows' THEN CASE os_number
                    WHEN '10.0' THEN '10' WHEN '6.3' THEN '8.1' WHEN '6.2' THEN '8'
                    WHEN '6.1' THEN '7' WHEN '6.0' THEN 'Vista' WHEN '5.1' THEN 'XP' ELSE os_number END
                 WHEN ua IS NOT NULL THEN os_number END AS os_version,
            crawler IS NOT NULL AS is_bot,
            if(is_bot, NULL, coalesce(apple, android)) AS device_model,
            CASE WHEN is_bot THEN NULL WHEN apple IS NOT NULL THEN 'Apple' WHEN android LIKE 'SM-%' THEN 'Samsung' END
                AS device_brand,
            CASE WHEN is_bot THEN 'Spider' WHEN device_brand = 'Samsung' THEN 'Samsung ' || android
                 WHEN ua IS NOT NULL THEN coalesce(device_model, 'Other') END AS device_family,
            coalesce(CASE os_family WHEN 'iOS' THEN contains(ua, 'iPad')
                WHEN 'Android' THEN NOT contains(ua, 'Mobile') END, false) AS is_tablet,
            coalesce(os_family IN ('iOS', 'Android') AND NOT is_tablet, false) AS is_mobile,
            coalesce(os_family IN ('iOS', 'Android') OR contains(ua, 'Touch'), false) AS is_touch_capable,
            coalesce(os_family IN ('Windows', 'Mac OS X', 'Chrome OS', 'Linux') AND NOT is_bot, false) AS is_pc,
            CASE WHEN is_bot THEN 'bot' WHEN is_tablet THEN 'tablet' WHEN is_mobile THEN 'mobile' WHEN is_pc THEN 'pc'
                 ELSE 'other' END AS device_class
        FROM named"""


USER_AGENT_COLUMNS = """user_agent_id, user_agent AS user_agent_raw, browser_family, browser_version, os_family, os_version,
    device_family, device_brand, device_model, is_mobile, is_tablet, is_touch_capable, is_pc, is_bot"""


def sessionize_sql(source: str) -> str:
    """Build a query that sessionizes events in `source` with a device ID, adding a `visit` number and `is_order`."""
    return f"""
        SELECT *, sum(opens::INTEGER) OVER (PARTITION BY device_id ORDER BY time_stamp) AS visit,
               order_id IS NOT NULL AND cart_products IS NOT NULL AS is_order
        FROM (SELECT *, coalesce(time_stamp - lag(time_stamp) OVER (PARTITION BY device_id ORDER BY time_stamp) > 1800,
                                 true) AS opens
              FROM {source} WHERE device_id IS NOT NULL)"""
