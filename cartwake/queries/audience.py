"""Session and visitor behaviour queries."""

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators import behaviour, click_rank, identity, navigation, sessions
from cartwake.queries import inputs
from cartwake.queries.shared_sql import (
    LINES,
    ORDERS_AND_REVENUE,
    PRODUCTS,
    SILVER,
    WHITESPACE_PATTERN,
    user_agent_attributes_sql,
    sessionize_sql,
    integer_sql,
    money_sql,
    price_sql,
    strip_sql,
)

_VISITS = f"{SILVER}, visits AS ({sessionize_sql('silver')})"


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's events, starting a new session after more than 30 minutes of inactivity."""
    return sessions.visit_sessions(inputs.events(spark, data_dir))


VISIT_SESSIONS_SQL = f"""
WITH {_VISITS}
SELECT device_id, min(event_time) AS session_start, max(event_time) AS session_end,
       first(event_id ORDER BY time_stamp, event_id) AS first_event_id, count(*) AS events,
       first(current_url ORDER BY time_stamp, event_id) AS landing_url, count(DISTINCT product_id) AS products,
       bool_or(is_order) AS has_order
FROM visits GROUP BY device_id, visit"""


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session entries, exits and transitions between page types, with transition durations."""
    return navigation.page_flow(inputs.events(spark, data_dir))


PAGE_FLOW_SQL = f"""
WITH {_VISITS},
ordered AS (
    SELECT *, lag(collection) OVER w AS came_from, time_stamp - lag(time_stamp) OVER w AS seconds,
           lead(event_id) OVER w IS NULL AS is_last
    FROM visits WINDOW w AS (PARTITION BY device_id, visit ORDER BY time_stamp, event_id))
SELECT step_kind, from_collection, to_collection, count(*) AS steps, count(DISTINCT (device_id, visit)) AS sessions,
       sum(seconds)::BIGINT AS total_seconds
FROM (SELECT if(seconds IS NULL, 'entry', 'move') AS step_kind, came_from AS from_collection,
             collection AS to_collection, seconds, device_id, visit FROM ordered
      UNION ALL SELECT 'exit', collection, NULL, NULL, device_id, visit FROM ordered WHERE is_last)
GROUP BY ALL"""


def conversion_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session conversion rate by device class, operating system and browser."""
    return sessions.conversion_by_platform(inputs.events(spark, data_dir))


CONVERSION_BY_PLATFORM_SQL = f"""
WITH {_VISITS},
summaries AS (
    SELECT first(user_agent ORDER BY time_stamp, event_id) AS user_agent, count(*) AS events,
           bool_or(is_order) AS has_order
    FROM visits GROUP BY device_id, visit)
SELECT device_class, os_family, browser_family, count(*) AS sessions, count(*) FILTER (events = 1) AS bounces,
       count(*) FILTER (has_order) AS ordering_sessions, ordering_sessions / sessions AS conversion_rate
FROM ({user_agent_attributes_sql("summaries")}) GROUP BY 1, 2, 3"""


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last cart and its value for each session without an order."""
    return sessions.abandoned_carts(inputs.events(spark, data_dir))


CART_ABANDONMENT_SQL = f"""
WITH {_VISITS},
carts AS (
    SELECT *, min(event_time) OVER whole AS session_start FROM visits
    WINDOW whole AS (PARTITION BY device_id, visit)
    QUALIFY NOT bool_or(is_order) OVER whole
        AND row_number() OVER (whole ORDER BY cart_products IS NULL, time_stamp DESC, event_id DESC) = 1)
SELECT device_id, session_start, coalesce(item.currency, currency) AS currency, event_id, count(*) AS cart_items,
       coalesce(sum(item.amount), 0)::BIGINT AS units,
       {money_sql(f"sum({price_sql('item.price')}::DECIMAL(38, 2) * item.amount)")} AS cart_value
FROM (SELECT *, unnest(cart_products) AS item FROM carts) GROUP BY 1, 2, 3, 4"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per store at each stage of the sequential funnel: product view, cart, order."""
    return behaviour.purchase_funnel(inputs.events(spark, data_dir))


_SO_FAR = "OVER (PARTITION BY store_id, device_id ORDER BY time_stamp, event_id)"

PURCHASE_FUNNEL_SQL = f"""
WITH {SILVER},
views AS (
    SELECT *, bool_or(product_id IS NOT NULL AND cart_products IS NULL) {_SO_FAR} AS saw
    FROM silver WHERE device_id IS NOT NULL),
carts AS (SELECT *, bool_or(saw AND cart_products IS NOT NULL AND order_id IS NULL) {_SO_FAR} AS filled FROM views)
SELECT store_id, count(DISTINCT device_id) AS devices, count(DISTINCT device_id) FILTER (saw) AS viewed,
       count(DISTINCT device_id) FILTER (filled) AS carted,
       count(DISTINCT device_id) FILTER (filled AND cart_products IS NOT NULL AND order_id IS NOT NULL) AS ordered
FROM carts GROUP BY store_id"""


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view-to-purchase conversion rate for each viewed product."""
    return behaviour.product_conversion(
        inputs.events(spark, data_dir), inputs.products(spark, data_dir)
    )


PRODUCT_CONVERSION_SQL = f"""
WITH {LINES}, {PRODUCTS},
seen AS (
    SELECT product_id, device_id, EXISTS (
        SELECT 1 FROM lines l
        WHERE l.product_id = v.product_id AND l.device_id = v.device_id AND l.time_stamp >= v.time_stamp)
        AS bought
    FROM silver v WHERE device_id IS NOT NULL AND product_id IS NOT NULL AND cart_products IS NULL)
SELECT product_id, product_name, count(*) AS views, count(DISTINCT device_id) AS viewers,
       count(DISTINCT device_id) FILTER (bought) AS buyers, buyers / viewers AS conversion_rate
FROM seen LEFT JOIN products USING (product_id) GROUP BY 1, 2"""


def option_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and devices per product option (material, stone, finish) selected or filtered on while browsing."""
    return behaviour.option_interest(inputs.events(spark, data_dir))


OPTION_INTEREST_SQL = f"""
WITH {SILVER}
SELECT attribute, choice, count(DISTINCT event_id) AS events, count(DISTINCT device_id) AS devices
FROM (SELECT event_id, device_id,
             unnest(['alloy', 'diamond', 'finish', 'pearlcolor', 'shapediamond', 'stone', o.option_label]) AS attribute,
             unnest([o.alloy, o.diamond, o.finish, o.pearlcolor, o.shapediamond, o.stone, o.value_label]) AS choice
      FROM (SELECT event_id, device_id, unnest("option") AS o FROM silver))
WHERE attribute IS NOT NULL AND choice IS NOT NULL GROUP BY ALL"""


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches by store and normalized search term."""
    return behaviour.search_terms(inputs.events(spark, data_dir))


SEARCH_TERMS_SQL = f"""
WITH {SILVER}
SELECT store_id, lower(trim(regexp_replace(key_search, '{WHITESPACE_PATTERN}+', ' ', 'g'))) AS term, count(*) AS searches,
       count(DISTINCT device_id) AS devices, count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS share
FROM silver WHERE term <> '' GROUP BY 1, 2"""


def recommendation_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recommendation clicks per slot and those that converted to a purchase within 24 hours."""
    return behaviour.recommendation_performance(inputs.events(spark, data_dir))


RECOMMENDATION_PERFORMANCE_SQL = f"""
WITH {LINES},
clicked AS (SELECT *, {integer_sql("recommendation_product_id")} AS suggested FROM silver),
outcomes AS (
    SELECT recommendation_clicked_position AS slot, device_id, EXISTS (
        SELECT 1 FROM lines l WHERE l.product_id = c.suggested AND l.device_id = c.device_id
            AND l.time_stamp - c.time_stamp BETWEEN 0 AND 86400) AS converted
    FROM clicked c WHERE suggested IS NOT NULL)
SELECT slot, count(*) AS clicks, count(DISTINCT device_id) AS devices, count(*) FILTER (converted) AS converted_clicks,
       converted_clicks / clicks AS conversion_rate
FROM outcomes GROUP BY slot"""


def referrer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order's revenue to the device's last external referrer within a 7-day lookback window."""
    return behaviour.referrer_attribution(inputs.events(spark, data_dir))


_HOST = "nullif(regexp_extract(lower({}), '^https?://([^/?#:]*)', 1), '')"

REFERRER_ATTRIBUTION_SQL = f"""
WITH {LINES},
touches AS (SELECT *, {_HOST.format("referrer_url")} AS site FROM silver WHERE site <> {_HOST.format("current_url")}),
credited AS (
    SELECT *, (SELECT site FROM touches t
               WHERE t.device_id = l.device_id AND l.time_stamp - t.time_stamp BETWEEN 0 AND 604800
               ORDER BY t.time_stamp DESC, t.event_id DESC LIMIT 1) AS referrer_host
    FROM lines l)
SELECT referrer_host, currency, {ORDERS_AND_REVENUE} FROM credited GROUP BY ALL"""


def burst_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose peak event rate suggests automation, and flag those with a bot user agent."""
    return behaviour.burst_traffic(inputs.events(spark, data_dir))


BURST_TRAFFIC_SQL = f"""
WITH {SILVER}
SELECT device_id, count(*) AS events, max(rate) AS peak_rate,
       first(event_time ORDER BY rate DESC, time_stamp) AS peak_time,
       bool_or(is_bot) AS declared_bot
FROM (SELECT *, count(*) OVER (PARTITION BY device_id ORDER BY time_stamp RANGE 59 PRECEDING) AS rate
      FROM ({user_agent_attributes_sql("silver")}) WHERE device_id IS NOT NULL)
GROUP BY device_id HAVING peak_rate >= 20"""


def visitor_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve visitor identities by clustering co-occurring devices, accounts and email addresses."""
    return identity.visitor_clusters(inputs.events(spark, data_dir))


VISITOR_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {SILVER},
together AS (
    SELECT DISTINCT ['device:' || device_id, 'user:' || user_id_db,
                     'email:' || nullif(lower({strip_sql("email_address")}), '')] AS ids
    FROM silver),
links AS MATERIALIZED (
    SELECT DISTINCT a, b FROM together, unnest(ids) x(a), unnest(ids) y(b) WHERE a IS NOT NULL AND b IS NOT NULL),
reachable AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reachable r JOIN links l ON l.a = r.b)
SELECT a AS identifier, min(b) AS visitor, count(*) AS cluster_size FROM reachable GROUP BY a"""


def product_click_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by centrality in the recommendation click graph."""
    return click_rank.product_click_rank(inputs.events(spark, data_dir))


EXACT_SUGGESTION_CLICKS = f"""
WITH {SILVER}
SELECT {integer_sql("viewing_product_id")} AS beside, {integer_sql("recommendation_product_id")} AS clicked
FROM silver WHERE beside IS NOT NULL AND clicked IS NOT NULL"""
