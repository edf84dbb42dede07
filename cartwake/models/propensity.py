"""Purchase propensity: the probability that a session results in an order, predicted from its first event only."""

import json
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions.text import url_host
from cartwake.functions.time import utc_midnight_epoch
from cartwake.models.history import warn_if_empty
from cartwake.models.logistic import fit_logistic
from cartwake.operators.agents import with_agent_attributes
from cartwake.operators.events import has_cart, is_order
from cartwake.operators.sessions import SessionMetric, session_bounds, visits
from cartwake.session import materialize

_NUM_HASHED_FEATURES = 2**10
_L2_PENALTY = 0.001


def _session_features() -> dict[str, Column]:
    """Return a session's categorical features, derived from the columns of its first event."""
    referrer = url_host("referrer_url")
    return {
        "source": F.when(referrer == url_host("current_url"), "shop").otherwise(
            referrer
        ),
        **{
            name: F.col(name)
            for name in ("collection", "device_class", "known_by", "progress")
        },
    }


def purchase_propensity(events: DataFrame, cutoff: date) -> DataFrame:
    """Score sessions that start on or after `cutoff`, using a logistic regression trained on earlier events."""
    is_before_cutoff = F.col("time_stamp") < utc_midnight_epoch(cutoff)
    first_event = F.struct(
        "time_stamp",
        "event_id",
        "collection",
        "referrer_url",
        "current_url",
        "user_agent",
        F.when(F.isnotnull("user_id_db"), "account")
        .when(F.isnotnull("email_address"), "email")
        .alias("known_by"),
        F.when(is_order(), "order").when(has_cart(), "cart").alias("progress"),
    )
    features = _session_features()
    buckets = {
        name: F.pmod(F.hash(F.lit(name), col), F.lit(_NUM_HASHED_FEATURES))
        for name, col in features.items()
    }
    sessions = visits(
        events,
        opening=SessionMetric(F.min, first_event),
        has_order=SessionMetric(F.max, is_order()),
        # Count only orders before the cutoff, to avoid label leakage from sessions that span it.
        label=SessionMetric(F.max, is_order() & is_before_cutoff),
    ).select("device_id", "first_second", "has_order", "label", "opening.*")
    hashed = with_agent_attributes(sessions).withColumns(buckets)
    featurized = materialize(
        hashed.select("device_id", "first_second", "has_order", "label", *buckets)
    )
    starts_before_cutoff = F.col("first_second") < utc_midnight_epoch(cutoff)
    training_data = featurized.where(starts_before_cutoff)
    scoring_data = featurized.where(~starts_before_cutoff)
    session_start, _ = session_bounds()
    score = (
        F.lit(0.5)
        if warn_if_empty(training_data, cutoff)
        else _fit_probability_expr(training_data, list(features))
    )
    return scoring_data.select(
        "device_id", session_start, "has_order", score.alias("score")
    )


def _fit_probability_expr(training_data: DataFrame, bucket_cols: list[str]) -> Column:
    """Fit a model on the hashed feature indices in `bucket_cols` and return the probability of `label` as a column."""
    # Aggregate identical examples into one weighted row, so the cost per iteration doesn't grow with traffic.
    examples = materialize(
        training_data.groupBy("label", F.array(*bucket_cols).alias("slots")).count()
    )
    features = F.expr(
        f"transform(sequence(0, {_NUM_HASHED_FEATURES - 1}), slot -> double(array_contains(slots, slot)))"
    )
    model = fit_logistic(
        examples, features, F.col("label"), F.col("count"), _L2_PENALTY
    )
    coefficients = F.from_json(F.lit(json.dumps(model.coefficients)), "array<double>")
    return model.probability(
        F.get(coefficients, bucket_col) for bucket_col in bucket_cols
    )
