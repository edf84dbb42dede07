"""Convert revenue to a single reporting currency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions.money import parse_price, sum_money
from cartwake.functions.text import strip, literal_map
from cartwake.operators.joins import lookup_join
from cartwake.schemas import ORDER_KEY
from cartwake.session import materialize

# Unambiguous symbols only. `kr`, `$` and `¥` each denote several currencies, so they are not mapped.
CURRENCY_CODES = {
    "€": "EUR",
    "£": "GBP",
    "zł": "PLN",
    "Kč": "CZK",
    "AU $": "AUD",
    "CA $": "CAD",
    "US $": "USD",
}

RATE_TYPE = "decimal(18,8)"


def currency_code(raw_currency: Column | str) -> Column:
    """Map a symbol in `CURRENCY_CODES` to its ISO code. Other values are returned trimmed."""
    return F.coalesce(
        literal_map(CURRENCY_CODES)[strip(raw_currency)], strip(raw_currency)
    )


def _rate_store_id(code: Column) -> Column:
    """Return `store_id` for ambiguous symbols such as `$` or `kr`, and null for ISO codes, whose rates are global."""
    return F.when(~code.rlike(r"^[A-Z]{3}\z"), F.col("store_id"))


def implied_rates(events: DataFrame, reporting_currency: str) -> DataFrame:
    """Infer exchange rates from cart prices, as the value of one unit of each `currency` in `reporting_currency`.

    The stores sell the same variants (a product with its selected options). Each `rate` is the median price ratio
    across variants seen in carts in both currencies, and `pieces` is the number of those variants. Ambiguous
    symbols get a separate rate per `store_id`; for ISO codes that column is null.
    """
    variant_key = F.xxhash64("item.product_id", F.sort_array("item.option.value_label"))
    items = events.select(
        F.explode_outer("cart_products").alias("item"), "currency", "store_id"
    )
    quotes = items.where("item.product_id <> 0").select(
        variant_key.alias("piece"),
        F.coalesce("item.currency", "currency").alias("currency"),
        "store_id",
        "item.price",
    )
    code = currency_code("currency")
    prices = materialize(
        quotes.distinct()
        .groupBy(
            "piece", code.alias("currency"), _rate_store_id(code).alias("store_id")
        )
        .agg(F.avg(F.log(parse_price(F.col("price")))).alias("log_price"))
        .dropna(subset=["currency", "log_price"])
    )
    reporting_prices = prices.where(F.col("currency") == reporting_currency).selectExpr(
        "piece", "log_price AS log_home_price"
    )
    median_ratio = F.exp(F.percentile_approx(F.expr("log_home_price - log_price"), 0.5))
    return (
        lookup_join(prices, reporting_prices, ["piece"], "inner")
        .groupBy("currency", "store_id")
        .agg(
            median_ratio.try_cast(RATE_TYPE).alias("rate"), F.count("*").alias("pieces")
        )
    )


def revenue_in_reporting_currency(
    geolocated_lines: DataFrame, rates: DataFrame, reporting_currency: str
) -> DataFrame:
    """Aggregate orders and revenue per day and country in `reporting_currency`.

    `rates` must have one `rate` per `currency`, and per `order_day` or `store_id` if those columns are present.
    As in `implied_rates`, `store_id` is null for ISO codes. Lines with revenue but no matching rate are
    excluded from the revenue total and counted in `unconverted_lines`.
    """
    rates = rates.withColumnRenamed("store_id", "rate_store")
    rate_key = [
        name
        for name in ("currency", "rate_store", "order_day")
        if name in rates.columns
    ]
    code = currency_code("currency")
    normalized_lines = geolocated_lines.withColumns(
        {"currency": code, "rate_store": _rate_store_id(code)}
    )
    rate = (
        F.when(F.col("currency") == reporting_currency, F.lit(1))
        .otherwise(F.col("rate"))
        .cast(RATE_TYPE)
    )
    return (
        lookup_join(normalized_lines, rates.select(*rate_key, "rate"), rate_key)
        .groupBy("order_day", "country")
        .agg(
            F.lit(reporting_currency).alias("currency"),
            F.count_distinct(F.struct(*ORDER_KEY)).alias("orders"),
            sum_money(F.col("revenue") * rate).alias("revenue"),
            F.count_if(F.isnotnull("revenue") & rate.isNull()).alias(
                "unconverted_lines"
            ),
        )
    )
