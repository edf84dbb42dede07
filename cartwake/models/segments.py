"""Customer segmentation by recency, frequency and volume."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.session import materialize

SEGMENT_FEATURES = ("recency_days", "orders", "units")


def customer_features(orders: DataFrame) -> DataFrame:
    """Compute recency, order count and units purchased for each customer in `latest_orders`.

    Recency is the number of days from the customer's last order to the latest order overall.
    """
    units = F.expr(
        "aggregate(cart_products.amount, 0L, (total, amount) -> total + greatest(amount, 0))"
    )
    customers = materialize(
        orders.groupBy("customer").agg(
            F.max("order_day").alias("last_day"),
            F.count("*").alias("orders"),
            F.sum(units).alias("units"),
        )
    )
    (reference_date,) = customers.agg(F.max("last_day")).first()
    recency = F.date_diff(F.lit(reference_date), "last_day").alias("recency_days")
    return customers.where("customer IS NOT NULL").select(
        "customer", recency, "orders", "units"
    )


def _standardised_log_features(customers: DataFrame) -> Column | None:
    """Return a vector of log-transformed `SEGMENT_FEATURES` with mean 0 and variance 1, or None for empty input."""
    log_features = [F.log1p(name) for name in SEGMENT_FEATURES]
    stats = customers.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    if stats[0][0] is None:
        return None
    scaled = (
        (feature - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    )
    return array_to_vector(F.array(*scaled))


def segment_customers(
    orders: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return `customer_features` with a k-means `segment`, numbered from least valuable (0) to most valuable."""
    customers = customer_features(orders)
    features = _standardised_log_features(customers)
    if features is None:
        return customers.withColumn("segment", F.lit(0))

    # The features are small integers, so millions of customers reduce to thousands of weighted points.
    weighted_points = materialize(
        customers.groupBy(*SEGMENT_FEATURES).count().withColumn("features", features)
    )
    model = KMeans(
        k=num_segments, weightCol="count", seed=seed, maxIter=100, tol=0.005
    ).fit(weighted_points)

    value_scores = [
        orders + units - recency for recency, orders, units in model.clusterCenters()
    ]
    clusters_by_value = F.lit(
        sorted(range(len(value_scores)), key=value_scores.__getitem__)
    )
    segment = (F.array_position(clusters_by_value, F.col("prediction")) - 1).cast("int")
    predictions = model.transform(customers.withColumn("features", features))
    return predictions.select(*customers.columns, segment.alias("segment"))
