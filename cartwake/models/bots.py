"""Detection of crawlers that spoof a browser user agent.

Devices that declare themselves as crawlers are the positive examples. The model uses only behavioural
features, never the user agent, so a high score means that an undeclared device behaves like a known crawler.
"""

from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions.time import MINUTE, period_index
from cartwake.models.logistic import fit_logistic
from cartwake.operators.agents import with_agent_attributes
from cartwake.operators.events import has_cart, is_view, deduplicate_events
from cartwake.session import materialize

_L2_PENALTY = 0.01

# Pseudo-count of non-bot events added to each device, which shrinks the scores of low-activity devices.
_BENEFIT_OF_DOUBT = 2


def compute_device_behaviour(events: DataFrame) -> DataFrame:
    """Aggregate per device: the `events` count, `declared_bot` flag, event rate, and share of each behaviour."""
    behaviour_flags = {
        "view_share": is_view(),
        "unreferred_share": F.isnull("referrer_url"),
        "clockless_share": F.isnull("local_time"),
        "interacting_share": has_cart()
        | F.isnotnull("key_search")
        | F.isnotnull("recommendation_product_id"),
    }
    deduplicated = deduplicate_events(
        with_agent_attributes(events.where("device_id IS NOT NULL")),
        "device_id",
        period_index("time_stamp", MINUTE).alias("minute"),
        "is_bot",
        *(flag.cast("int").alias(name) for name, flag in behaviour_flags.items()),
    )
    return deduplicated.groupBy("device_id").agg(
        F.count("*").alias("events"),
        F.max("is_bot").alias("declared_bot"),
        (F.count("*") / F.count_distinct("minute")).alias("events_per_active_minute"),
        *(F.avg(name).alias(name) for name in behaviour_flags),
    )


def detect_disguised_bots(
    events: DataFrame, min_events: int = 10, threshold: float = 0.5
) -> DataFrame:
    """Return the output of `compute_device_behaviour` with `bot_score` and `is_disguised` columns added.

    `is_disguised` flags undeclared devices that score at least `threshold`. The model is trained on devices with
    at least `min_events` events and scores all devices, discounting those with few events. The score is null
    unless the training set contains both declared and undeclared devices.
    """
    devices = materialize(compute_device_behaviour(events))
    is_train = F.col("events") >= min_events
    bot_count, total = (
        devices.where(is_train).agg(F.count_if("declared_bot"), F.count("*")).first()
    )

    score = F.lit(None).cast("double")
    if 0 < bot_count < total:
        features = [
            F.log("events_per_active_minute"),
            *(F.col(c) for c in devices.columns if c.endswith("_share")),
        ]
        # Crawlers are rare, so balance the classes by giving each the same total weight.
        weight = F.when(F.col("declared_bot"), total / bot_count).otherwise(
            total / (total - bot_count)
        )
        model = fit_logistic(
            devices.where(is_train),
            F.array(*features),
            F.col("declared_bot"),
            weight,
            _L2_PENALTY,
        )
        shrinkage = F.col("events") / (F.col("events") + _BENEFIT_OF_DOUBT)
        score = shrinkage * model.probability(map(mul, features, model.coefficients))
    is_suspicious = F.coalesce(score >= threshold, F.lit(False))
    return devices.withColumns(
        {"bot_score": score, "is_disguised": is_suspicious & ~F.col("declared_bot")}
    )
