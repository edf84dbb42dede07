"""Short-term demand forecasts per product, for inventory planning.

Most products sell only a few units in two weeks, so their recent sales are mostly noise. The forecast scales
the shop's recent volume by traffic growth and allocates it to products using a weighted blend of three signals:
each product's share of recent units, of cumulative units, and of cumulative views. The weights are those
that best predict the last period from the periods before it.
"""

from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions.time import DAY, utc_midnight_epoch
from cartwake.models.history import warn_if_empty
from cartwake.operators.events import is_view, deduplicate_events
from cartwake.operators.orders import has_known_product_id, order_lines
from cartwake.session import materialize, run_concurrently

SIGNALS = ("recent", "sold", "viewed")
_BLEND_STEPS = 20

# A larger period-over-period change in traffic is assumed to be a campaign or an outage rather than a trend.
MAX_GROWTH = 0.2


def _compute_signals(history: DataFrame, end: int, period: int) -> DataFrame:
    """Compute each product's `SIGNALS` as of `end`, and as of one period earlier with the prefix `earlier_`."""
    sales = order_lines(history).selectExpr(
        "product_id", "time_stamp", "greatest(amount, 0) AS units", "0 AS views"
    )
    views = deduplicate_events(history.where(is_view()), "product_id", "time_stamp")
    activity = sales.union(
        views.selectExpr("product_id", "time_stamp", "0", "1")
    ).where(has_known_product_id())
    agg_exprs = []
    for prefix, cutoff in (("", end), ("earlier_", end - period)):
        agg_exprs += [
            f"sum(if(time_stamp >= {cutoff - period} AND time_stamp < {cutoff}, units, 0D)) AS {prefix}recent",
            f"sum(if(time_stamp < {cutoff}, units, 0D)) AS {prefix}sold",
            f"sum(if(time_stamp < {cutoff}, views, 0D)) AS {prefix}viewed",
        ]
    agg_exprs.append(
        f"sum(if(time_stamp < {end - 2 * period}, views, 0D)) AS earliest_viewed"
    )
    return activity.groupBy("product_id").agg(*map(F.expr, agg_exprs))


def _compute_view_growth(signals: DataFrame, max_growth: float) -> float:
    """Return the period-over-period view growth rate, clipped to +/- `max_growth`, or 0 without two full periods."""
    current, earlier, earliest = signals.agg(
        *map(F.sum, ("viewed", "earlier_viewed", "earliest_viewed"))
    ).first()
    if not earliest or earlier == earliest:
        return 0.0
    return float(
        np.clip((current - earlier) / (earlier - earliest) - 1, -max_growth, max_growth)
    )


def _fit_signal_weights(signals: DataFrame) -> np.ndarray:
    """Return a weight for each of the `SIGNALS`, using grid search to minimize squared error on the last period."""
    earlier_cols = [f"earlier_{name}" for name in SIGNALS]
    terms = [
        SIGNALS,
        earlier_cols,
        [f"{name} * recent" for name in earlier_cols],
        [f"{left} * {right}" for left, right in product(earlier_cols, repeat=2)],
    ]
    totals, earlier_totals, target_products, gram_matrix = map(
        np.array,
        signals.select(
            *(
                F.array(*(F.expr(f"coalesce(sum({t}), 0)") for t in row))
                for row in terms
            )
        ).first(),
    )

    def compute_scale_factors(signal_totals: np.ndarray) -> np.ndarray:
        return np.divide(
            totals[0],
            signal_totals,
            out=np.zeros(len(signal_totals)),
            where=signal_totals > 0,
        )

    grid = np.array(list(product(range(_BLEND_STEPS + 1), repeat=len(SIGNALS))))
    blends = grid[grid.sum(axis=1) == _BLEND_STEPS] / _BLEND_STEPS
    weights = blends * compute_scale_factors(earlier_totals)
    errors = (
        (weights @ gram_matrix.reshape(len(SIGNALS), -1) - 2 * target_products)
        * weights
    ).sum(axis=1)
    # Without an earlier period all blends tie, so break ties by choosing the most uniform one.
    best_index = np.lexsort((blends.var(axis=1), errors))[0]
    return blends[best_index] * compute_scale_factors(totals)


def forecast_units(
    events: DataFrame, start: date, days: int = 14, max_growth: float = MAX_GROWTH
) -> DataFrame:
    """Compute `forecast_units` per sold or viewed product for `days` days from `start`, using only earlier events."""
    history = events.where(F.col("time_stamp") < utc_midnight_epoch(start))
    signals = materialize(
        _compute_signals(history, utc_midnight_epoch(start), days * DAY)
    )
    warn_if_empty(signals, start)
    weights = _fit_signal_weights(signals) * (
        1 + _compute_view_growth(signals, max_growth)
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(SIGNALS, weights, strict=True)
    )
    return signals.select("product_id", sum(terms).alias("forecast_units"))


def backtest_forecast(
    events: DataFrame, start: date, days: int = 14, max_growth: float = MAX_GROWTH
) -> DataFrame:
    """Return the forecast and units sold in the `days` days before and after `start`, per previously sold product."""
    day_offset = F.date_diff("order_day", F.lit(start))

    def sum_units(first_day: int, last_day: int) -> Column:
        return F.coalesce(
            F.sum(F.when(day_offset.between(first_day, last_day), F.col("amount"))),
            F.lit(0),
        )

    actuals = (
        order_lines(events)
        .where(has_known_product_id())
        .groupBy("product_id")
        .agg(
            sum_units(-days, -1).alias("recent_units"),
            sum_units(0, days - 1).alias("actual_units"),
            F.min(day_offset).alias("first"),
        )
        .where("first < 0")
        .drop("first")
    )
    materialized_actuals, forecast = run_concurrently(
        events.sparkSession,
        lambda: materialize(actuals),
        lambda: forecast_units(events, start, days, max_growth),
    )
    return materialized_actuals.join(forecast, "product_id")
