"""Tests that compare sketches with exact results and evaluate models on holdout data."""

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartwake.functions.time import DAY, utc_midnight_epoch
from cartwake.models.bots import detect_disguised_bots
from cartwake.models.demand import forecast_units
from cartwake.models.propensity import purchase_propensity
from cartwake.models.recommendations import (
    POPULARITY_WEIGHT,
    browsing_history,
    product_affinities,
    recommend_products,
)
from cartwake.queries import estimates, geo, inputs
from tests.building import NEW_YEAR_EPOCH, make_df, item, order, timed
from tests.comparing import assert_matches_sql, to_multiset, run_sql


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()]


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Return the ROC AUC: the probability that a positive example scores higher than a negative one."""
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_unique_visitors_are_within_five_percent(spark, data_dir):
    exact = {
        row[:4]: row[4] for row in fetch_sql_rows(estimates.EXACT_VISITORS, data_dir)
    }
    estimated = {
        row[:4]: row[4]
        for row in estimates.approx_unique_visitors(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_order_value_quantiles_are_within_rank_error_bound(spark, data_dir):
    order_values = dict(fetch_sql_rows(estimates.EXACT_ORDER_VALUES, data_dir))
    rows = estimates.approx_order_value_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (name, p, len(order_values[name]))
        for name in order_values
        for p in (50, 90, 99)
    )
    for currency, percentile, order_count, estimate in rows:
        assert (
            sum(value < estimate for value in order_values[currency])
            <= (percentile / 100 + 0.002) * order_count + 1
        )
        assert (
            sum(value <= estimate for value in order_values[currency])
            >= (percentile / 100 - 0.002) * order_count - 1
        )


def test_heavy_hitters_include_all_frequent_ips_and_exclude_rare_ips(spark, data_dir):
    exact = dict(fetch_sql_rows(estimates.EXACT_ADDRESS_EVENTS, data_dir))
    countries = {
        row[0]: row[1] for row in fetch_sql_rows(geo.IP_GEOLOCATE_SQL, data_dir)
    }
    total = sum(exact.values())
    rows = estimates.approx_heavy_addresses(spark, data_dir).collect()
    assert {ip for ip in exact if exact[ip] >= total / 200} <= {row.ip for row in rows}
    for ip, country, event_count, total_events in rows:
        assert exact[ip] >= total / 400
        assert (country, event_count, total_events) == (
            countries[ip],
            pytest.approx(exact[ip], abs=total / 1000),
            total,
        )


def test_propensity_scores_every_holdout_visit(spark, data_dir):
    scored = estimates.purchase_propensity(spark, data_dir).toArrow()
    assert_matches_sql(
        scored.drop_columns("score"), estimates.EXACT_VISIT_OUTCOMES, data_dir
    )
    assert scored.to_pandas().score.between(0, 1).all()


def test_propensity_meets_auc_and_calibration_thresholds_on_holdout(spark, large_dir):
    visits_pdf = estimates.purchase_propensity(spark, large_dir).toPandas()
    assert compute_roc_auc(visits_pdf.score, visits_pdf.has_order) >= 0.6
    assert visits_pdf.score.mean() == pytest.approx(
        visits_pdf.has_order.mean(), abs=0.05
    )


def test_propensity_has_no_leakage_from_later_events_in_visit(spark):
    cutoff = date(2024, 2, 1)
    order_fields = {"order_id": 1, "cart_products": [item()]}
    training_events = [
        {"device_id": f"d{i}", "collection": f"c{i % 2}"} for i in range(20)
    ]
    training_events += [{"device_id": f"d{i}", **order_fields} for i in range(0, 12, 2)]
    first_events = [
        {
            "device_id": name,
            "collection": "c0",
            "time_stamp": utc_midnight_epoch(cutoff),
        }
        for name in ("buys", "leaves")
    ]
    events_df = timed(
        spark,
        [
            *training_events,
            *first_events,
            {
                "device_id": "buys",
                "time_stamp": utc_midnight_epoch(cutoff) + 9,
                **order_fields,
            },
        ],
    )
    buyer, non_buyer = (
        purchase_propensity(events_df, cutoff).orderBy("device_id").collect()
    )
    assert (buyer.has_order, non_buyer.has_order) == (True, False)
    assert buyer.score == non_buyer.score == pytest.approx(0.6, abs=0.1)


def get_browsed_products(data_dir: str, *, held_out: bool) -> dict[str, set[int]]:
    rows = fetch_sql_rows(estimates.EXACT_PRODUCTS_SEEN, data_dir)
    return {
        device: set(products)
        for device, is_held_out, products in rows
        if is_held_out == held_out
    }


def get_validated_recommendations(spark, data_dir: str) -> dict[str, set[int]]:
    """Return recommended product IDs per device, after asserting each device gets up to ten ranked, unseen products."""
    history = get_browsed_products(data_dir, held_out=False)
    recommendations = {}
    for row in sorted(estimates.product_recommendations(spark, data_dir).collect()):
        recommendations.setdefault(row.device_id, []).append(row)
    products = set().union(*history.values())
    assert recommendations.keys() <= history.keys()
    for device, seen in history.items():
        rows = recommendations.get(device, [])
        assert [row.suggestion_rank for row in rows] == list(
            range(1, min(10, len(products) - len(seen)) + 1)
        )
        assert len(({row.product_id for row in rows} & products) - seen) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    return {
        device: {row.product_id for row in rows}
        for device, rows in recommendations.items()
    }


def test_recommends_fewer_than_ten_when_few_unseen_products_remain(spark, awkward_dir):
    assert (
        0
        < max(map(len, get_validated_recommendations(spark, awkward_dir).values()))
        < 10
    )


@pytest.mark.parametrize("sizes", [(1000, 1001, 5000), (13,), (1, 2, 3)])
def test_affinities_match_sliding_window_reference(spark, sizes):
    rng = np.random.default_rng(0)
    views = []
    weights = Counter()
    totals = Counter()
    for size in sizes:
        # Force timestamp ties: many products are first viewed in the same second.
        history = sorted(
            zip(
                rng.integers(20, size=size).tolist(),
                rng.permutation(size).tolist(),
                strict=True,
            )
        )
        views += [(f"d{size}", *view) for view in history]
        for index, (_, product) in enumerate(history):
            for _, neighbour in history[index + 1 : index + 5]:
                weights.update(
                    {(product, neighbour): size**-0.5, (neighbour, product): size**-0.5}
                )
                totals.update({product: size**-0.5, neighbour: size**-0.5})
    events_df = make_df(
        spark, views, "device_id string, time_stamp bigint, product_id bigint"
    )
    actual = {
        row[:2]: row.affinity
        for row in product_affinities(browsing_history(events_df), reach=4).collect()
    }
    assert actual.keys() == weights.keys()
    assert np.allclose(
        [actual[pair] * (totals[pair[0]] + 1) for pair in weights],
        list(weights.values()),
        rtol=1e-4,
    )


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    events_df = inputs.events(spark, data_dir).where(
        F.col("time_stamp") < utc_midnight_epoch(estimates.HOLDOUT_START)
    )
    history = get_browsed_products(data_dir, held_out=False)
    viewer_counts = Counter(product for seen in history.values() for product in seen)
    affinities_pdf = product_affinities(browsing_history(events_df)).toPandas()
    affinity_matrix = affinities_pdf.pivot(
        index="product_id", columns="neighbour", values="affinity"
    )
    popularity = pd.Series(viewer_counts) / viewer_counts.total() * POPULARITY_WEIGHT
    scores = (
        affinity_matrix.reindex(
            index=popularity.index, columns=popularity.index
        ).fillna(0)
        + popularity
    )

    recommendations_pdf = recommend_products(
        events_df, estimates.HOLDOUT_START, count=3
    ).toPandas()
    for device, device_pdf in recommendations_pdf.sort_values(
        "suggestion_rank"
    ).groupby("device_id"):
        unseen_scores = scores.loc[list(history[device])].max().drop(history[device])
        assert list(device_pdf.score) == pytest.approx(list(unseen_scores.nlargest(3)))
        assert list(device_pdf.score) == pytest.approx(
            list(unseen_scores[device_pdf.product_id])
        )


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    recommendations = get_validated_recommendations(spark, large_dir)
    history = get_browsed_products(large_dir, held_out=False)
    holdout = get_browsed_products(large_dir, held_out=True)
    viewer_counts = Counter(product for seen in history.values() for product in seen)
    popular_products = sorted(
        viewer_counts, key=lambda product: (-viewer_counts[product], product)
    )
    returning_devices = history.keys() & holdout.keys()
    hits = sum(
        bool(recommendations[device] & holdout[device]) for device in returning_devices
    )
    baseline_hits = sum(
        bool(
            holdout[d].intersection(
                [p for p in popular_products if p not in history[d]][:10]
            )
        )
        for d in returning_devices
    )
    assert hits >= 1.1 * baseline_hits > 0


def test_forecast_covers_every_previously_sold_product(spark, data_dir):
    result = estimates.demand_forecast(spark, data_dir).toArrow()
    assert_matches_sql(
        result.drop_columns("forecast_units"), estimates.EXACT_DEMAND, data_dir
    )
    assert all(0 <= units < np.inf for units in result["forecast_units"].to_pylist())


def test_forecast_scales_with_traffic_growth(spark):
    period_seconds = 14 * DAY
    views = [
        {"product_id": "1", "time_stamp": NEW_YEAR_EPOCH + period * period_seconds}
        for period in [0] + [1] * 10 + [2] * 11
    ]
    events_df = timed(
        spark,
        [
            *views,
            order(1, item(amount=100), time_stamp=NEW_YEAR_EPOCH + 2 * period_seconds),
        ],
    )
    assert dict(
        forecast_units(events_df, date(2024, 2, 12)).collect()
    ) == pytest.approx({1: 110})


def test_forecast_beats_naive_two_week_baseline(spark, large_dir):
    result = estimates.demand_forecast(spark, large_dir).toArrow()
    recent, actual, forecast = (
        result[f"{name}_units"].to_numpy() for name in ("recent", "actual", "forecast")
    )
    assert np.linalg.norm(forecast - actual) <= 0.95 * np.linalg.norm(recent - actual)


def test_forecast_has_no_leakage_from_holdout(spark, awkward_dir):
    events_df = inputs.events(spark, awkward_dir)
    cutoff = estimates.HOLDOUT_START
    expected_df = forecast_units(
        events_df.where(F.col("time_stamp") < utc_midnight_epoch(cutoff)), cutoff
    )
    assert dict(forecast_units(events_df, cutoff).collect()) == pytest.approx(
        dict(expected_df.collect())
    )


def test_segments_use_expected_features_and_form_compact_clusters(spark, data_dir):
    result = estimates.customer_segments(spark, data_dir).toArrow()
    assert_matches_sql(
        result.drop_columns("segment"), estimates.EXACT_CUSTOMER_FIGURES, data_dir
    )

    customers_pdf = result.to_pandas()
    log_features = np.log1p(customers_pdf[["recency_days", "orders", "units"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.95
    assert (
        np.choose(customers_pdf.segment, squared_distances.T).sum()
        <= 0.5 * (scaled_features.to_numpy() ** 2).sum()
    )


def test_detects_bots_with_spoofed_user_agents(spark, large_dir):
    events_df = inputs.events(spark, large_dir)
    declared_bots_df = estimates.disguised_bot_detection(spark, large_dir).where(
        "declared_bot AND events >= 10"
    )
    spoofed_ids = sorted(row.device_id for row in declared_bots_df.collect())[::2]
    spoofed_agent = F.when(
        F.col("device_id").isin(spoofed_ids), "Firefox/121.0"
    ).otherwise(F.col("user_agent"))
    devices_pdf = (
        detect_disguised_bots(events_df.withColumn("user_agent", spoofed_agent))
        .where("NOT declared_bot")
        .toPandas()
    )
    is_spoofed = devices_pdf.device_id.isin(spoofed_ids)
    assert devices_pdf.is_disguised[is_spoofed].mean() >= 0.9
    assert devices_pdf.is_disguised[~is_spoofed].mean() <= 0.02
    assert (devices_pdf.is_disguised == (devices_pdf.bot_score >= 0.5)).all()


def test_flags_no_devices_without_declared_bots_to_train_on(spark):
    events_df = timed(
        spark,
        [
            {"device_id": "d", "time_stamp": NEW_YEAR_EPOCH + second}
            for second in range(30)
        ]
        + [{}],
    )
    assert to_multiset(
        detect_disguised_bots(events_df).select(
            "device_id", "bot_score", "is_disguised"
        )
    ) == to_multiset([("d", None, False)])
