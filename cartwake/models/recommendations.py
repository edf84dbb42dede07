"""Recommend unseen products to each device based on item-to-item co-occurrence in browsing histories.

A product's score for a device is its popularity plus its maximum affinity to any product the device has seen.
The threshold algorithm (Fagin, Lotem and Naor, PODS 2001) finds the exact top k without cross joining devices
with the catalog. An initial ranking, built from the most popular products and each seen product's nearest
neighbours, sets a score threshold per device. Remaining neighbours are fetched only if they exceed it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartwake.functions.time import utc_midnight_epoch
from cartwake.models.history import warn_if_empty
from cartwake.operators.joins import lookup_join
from cartwake.session import materialize

NEIGHBOUR_WINDOW = 4
POPULARITY_WEIGHT = 0.3

_TIE_SHARDS = 64
_RANKS_PER_ROW = 10_000


def browsing_history(events: DataFrame) -> DataFrame:
    """Return one row per device and product, with `first_seen` and the device's distinct product count."""
    seen_products = (
        events.dropna(subset=["device_id", "product_id"])
        .groupBy("device_id", "product_id")
        .agg(F.min("time_stamp").alias("first_seen"))
    )
    return lookup_join(
        seen_products,
        seen_products.groupBy("device_id").agg(
            F.count("first_seen").alias("history_size")
        ),
        ["device_id"],
    )


def _cooccurrence_pairs(history: DataFrame, reach: int) -> DataFrame:
    """Pair each product with every `next` product the same device first saw within the following `reach` steps.

    Histories are range-partitioned into blocks so that no single task sorts an entire long history. Pairs that
    cross a block boundary are computed from only the first and last `reach` rows of each of a device's blocks.
    """
    order_cols = ("first_seen", "product_id")
    num_partitions = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = history.repartitionByRange(
        num_partitions, "device_id", *order_cols
    ).withColumn("block", F.spark_partition_id())
    # Range boundaries are sampled, so materialize to give both uses below the same blocks.
    partitioned = materialize(partitioned)

    def build_pairs(df: DataFrame, window: WindowSpec) -> DataFrame:
        next_products = F.array(
            *(
                F.lead(F.struct("product_id", "block"), n).over(window)
                for n in range(1, reach + 1)
            )
        )
        with_next = df.select(
            "product_id", "block", "history_size", next_products.alias("next")
        )
        return with_next.withColumn("next", F.explode("next"))

    block_window = Window.partitionBy("device_id", "block").orderBy(*order_cols)
    row_num = F.row_number().over(block_window)
    block_size = F.count("*").over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_boundary = (block_size < F.col("history_size")) & (
        (row_num <= reach) | (row_num > block_size - reach)
    )
    boundary_rows = partitioned.withColumn("at_border", is_boundary).where("at_border")
    cross_block_pairs = build_pairs(
        boundary_rows, Window.partitionBy("device_id").orderBy(*order_cols)
    ).where("next.block <> block")
    return (
        build_pairs(partitioned, block_window)
        .where("next IS NOT NULL")
        .union(cross_block_pairs)
        .withColumn("next", F.col("next.product_id"))
    )


def product_affinities(history: DataFrame, reach: int = NEIGHBOUR_WINDOW) -> DataFrame:
    """Compute each product's `affinity` to each `neighbour`. A product's affinities sum to less than 1.

    Products are neighbours if a device first saw them within `reach` steps of each other. Long histories
    are down-weighted because they are a weak signal of preference.
    """
    pairs = (
        _cooccurrence_pairs(history, reach)
        .withColumn("weight", F.expr("CAST(1 / sqrt(history_size) AS DECIMAL(8, 7))"))
        .selectExpr(
            "stack(2, product_id, next, next, product_id) AS (product_id, neighbour)",
            "weight",
        )
        .groupBy("product_id", "neighbour")
        .agg(F.sum("weight").alias("weight"))
    )
    totals = pairs.groupBy("product_id").agg(F.sum("weight").alias("total"))
    affinity = "double(weight) / (double(total) + 1) AS affinity"
    return lookup_join(pairs, totals, ["product_id"]).selectExpr(
        "product_id", "neighbour", affinity
    )


def _rank_by_popularity(history: DataFrame) -> DataFrame:
    """Return each product's `share` of all history rows and its 1-based popularity rank, `place`.

    Products are ranked within groups of equal count. Only the group sizes, of which there are few,
    go through the unpartitioned running sum.
    """
    group_cols = ["count", "shard"]
    shard = F.pmod(F.xxhash64("product_id"), F.lit(_TIE_SHARDS))
    counts = history.groupBy("product_id").count().withColumn("shard", shard)
    running_window = Window.orderBy(F.desc("count"), "shard")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    groups = (
        counts.groupBy(*group_cols)
        .agg(F.count("*").alias("size"))
        .select(
            *group_cols,
            (F.sum("size").over(running_window) - F.col("size")).alias("ahead"),
            (F.col("count") / F.sum(F.expr("count * size")).over(total_window)).alias(
                "share"
            ),
        )
    )
    rank = F.col("ahead") + F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("product_id")
    )
    return lookup_join(counts, groups, group_cols).select(
        "product_id", "share", rank.alias("place")
    )


def _explode_ranks(devices: DataFrame) -> DataFrame:
    """Explode each device into one row per `place` from 1 to `last_place`, spreading long ranges across tasks."""
    return (
        devices.selectExpr(
            "*", f"explode(sequence(1, last_place, {_RANKS_PER_ROW})) AS start"
        )
        .repartition(
            devices.sparkSession.sparkContext.defaultParallelism, "device_id", "start"
        )
        .selectExpr(
            "device_id",
            f"explode(sequence(start, least(start + {_RANKS_PER_ROW - 1}, last_place))) AS place",
        )
    )


def _top_unseen_products(
    candidates: DataFrame, history: DataFrame, count: int
) -> DataFrame:
    """Rank `(device_id, product_id, score)` candidates by max score and keep each device's top `count` unseen."""
    # Spark applies the rank limit in each task before the shuffle, so no task collects all of a device's candidates.
    rank_window = Window.partitionBy("device_id").orderBy(F.desc("score"), "product_id")
    return (
        history.selectExpr("device_id", "product_id", "double('inf') AS score")
        .union(candidates)
        .groupBy("device_id", "product_id")
        .agg(F.max("score").alias("score"))
        .where("score < double('inf')")
        .select(
            "device_id",
            F.row_number().over(rank_window).alias("suggestion_rank"),
            "product_id",
            "score",
        )
        .where(F.col("suggestion_rank") <= count)
    )


def _score_tier(score_col: str) -> Column:
    """Bucket scores by powers of two. A product's neighbour scores have a small sum, so few fall in high tiers."""
    return F.floor(F.log2(score_col))


def _candidates_above_threshold(
    history: DataFrame,
    ranking: DataFrame,
    neighbours: DataFrame,
    upper_bounds: DataFrame,
) -> DataFrame:
    """Return the neighbours that exceed the lowest score in a device's `ranking`.

    `upper_bounds` holds `best_unread`, the highest score among each product's neighbours not yet fetched.
    """
    thresholds = ranking.groupBy("device_id").agg(F.min("score").alias("bar"))
    history_with_bounds = lookup_join(
        lookup_join(history, upper_bounds, ["product_id"]), thresholds, ["device_id"]
    )
    return (
        history_with_bounds.where("best_unread > bar")
        .withColumn(
            "tier",
            F.explode(F.sequence(_score_tier("bar"), _score_tier("best_unread"))),
        )
        .join(
            neighbours.withColumn("tier", _score_tier("score")), ["product_id", "tier"]
        )
        .where("score > bar AND score <= best_unread")
        .select("device_id", "neighbour", "score")
    )


def recommend_products(
    events: DataFrame, cutoff: date, count: int = 10, reach: int = NEIGHBOUR_WINDOW
) -> DataFrame:
    """Return the top `count` unseen products for each device, based on events before `cutoff`."""
    history = materialize(
        browsing_history(events.where(F.col("time_stamp") < utc_midnight_epoch(cutoff)))
    )
    warn_if_empty(history, cutoff)
    affinities = product_affinities(history, reach)
    popularity = materialize(
        _rank_by_popularity(history).withColumn(
            "score", F.col("share") * POPULARITY_WEIGHT
        )
    )
    neighbours = materialize(
        lookup_join(
            affinities,
            popularity.withColumnRenamed("product_id", "neighbour"),
            ["neighbour"],
        )
        .withColumn("score", F.col("score") + F.col("affinity"))
        .select("product_id", "neighbour", "score")
    )
    neighbour_rank = F.row_number().over(
        Window.partitionBy("product_id").orderBy(F.desc("score"), "neighbour")
    )
    nearest_neighbours = materialize(
        neighbours.withColumn("closeness", neighbour_rank).where(
            F.col("closeness") <= count + 1
        )
    )

    # The top `history_size + count` popular products include at least `count` that the device has not seen.
    devices = history.selectExpr(
        "device_id", f"history_size + {count} AS last_place"
    ).distinct()
    popular = lookup_join(_explode_ranks(devices), popularity, ["place"], "inner")
    related = lookup_join(
        history,
        nearest_neighbours.where(F.col("closeness") <= count),
        ["product_id"],
        "inner",
    )
    candidates = popular.select("device_id", "product_id", "score").union(
        related.select("device_id", "neighbour", "score")
    )
    initial_ranking = materialize(
        _top_unseen_products(candidates, history, count).drop("suggestion_rank")
    )

    upper_bounds = nearest_neighbours.where(F.col("closeness") > count).selectExpr(
        "product_id", "score AS best_unread"
    )
    return _top_unseen_products(
        initial_ranking.union(
            _candidates_above_threshold(
                history, initial_ranking, neighbours, upper_bounds
            )
        ),
        history,
        count,
    )
