"""K-means clustering and peer-group recommendations."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count
from starmart.operators.ordering import ordered_groups
from starmart.operators.ranking import top_n_per_group
from starmart.operators.skew import lookup, repeat_rows
from starmart.workspace import materialize

# Standard deviations below this are treated as floating-point noise.
CONSTANT_TOLERANCE = 1e-9
# Weight of an item's market-wide sales relative to its sales within the peer group.
MARKET_WEIGHT = 0.02


def segment(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    max_cost_ratio: float = 0.5,
    max_inits: int = 6,
) -> DataFrame:
    """Add a ``segment`` from 0 to ``k - 1`` using k-means on the standardized features.

    K-means can converge to a poor local optimum, so up to ``max_inits`` seeds are tried, until no
    cluster is empty and the within-cluster share of the variance is at most ``max_cost_ratio``.
    """
    df = materialize(df)
    moments = df.select(
        *(F.struct(F.avg(f), F.stddev_pop(f)) for f in features)
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(features, moments)
        if (stddev or 0) > CONSTANT_TOLERANCE
    ]
    if not scaled:
        return df.withColumn("segment", F.lit(0))

    point = F.array(*scaled)
    points = materialize(df.groupBy(point.alias("point")).agg(row_count("weight")))
    num_distinct, num_rows = points.agg(F.count("*"), F.sum("weight")).first()
    if num_distinct <= k:
        centroids = sorted(row.point for row in points.collect())
    else:
        model = _select_best_initialization(
            points, k, max_cost_ratio * num_rows * len(scaled), max_inits
        )
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    return df.withColumn("segment", _nearest_centroid(scaled, centroids))


def _build_kmeans(k: int, **params: object) -> KMeans:
    # The block solver fails when there are fewer distinct points than centroids.
    return KMeans(k=k, weightCol="weight", solver="row", **params)


def _select_best_initialization(
    points: DataFrame, k: int, target_cost: float, max_inits: int
) -> KMeansModel:
    vectors = points.withColumn("features", array_to_vector("point"))
    runs = []
    for seed in range(max_inits):
        model = _build_kmeans(k, seed=seed, tol=0.02).fit(vectors)
        num_empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        runs.append((num_empty_clusters, model.summary.trainingCost, seed, model))
        if not num_empty_clusters and model.summary.trainingCost <= target_cost:
            break
    return min(runs)[-1]


def _nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    distances = [
        F.struct(
            sum((value - coord) ** 2 for value, coord in zip(features, centroid)).alias(
                "distance"
            ),
            F.lit(cluster_id).alias("number"),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    return F.least(*distances)["number"]


def cluster_users(
    usage: DataFrame, k: int, num_features: int, max_iter: int
) -> DataFrame:
    """Assign each ``user`` to one of ``k`` clusters (``peers``) by its ``uses`` per ``kind``.

    Kinds are hashed into ``num_features`` buckets. Features are the square roots of usage shares,
    so neither total volume nor a single kind dominates. K-means runs up to ``max_iter`` iterations.
    """
    bucket = F.pmod(F.hash("kind"), F.lit(num_features)).alias("slot")
    shares = f"transform(sequence(0, {num_features - 1}), s -> sqrt(coalesce(slots[s], 0) / uses))"
    user_features = materialize(
        usage.groupBy("user", bucket)
        .agg(F.sum("uses").alias("uses"))
        .groupBy("user")
        .agg(
            F.expr("map_from_entries(collect_list(struct(slot, uses))) AS slots"),
            F.sum("uses").alias("uses"),
        )
    ).select("user", "uses", array_to_vector(F.expr(shares)).alias("features"))
    if user_features.isEmpty():
        return user_features.select("user", F.lit(0).alias("peers"))
    kmeans = _build_kmeans(k, predictionCol="peers", seed=0, maxIter=max_iter)
    model = kmeans.fit(user_features.withColumn("weight", F.log1p("uses")))
    return model.transform(user_features).select("user", "peers")


def recommend_items(
    usage: DataFrame,
    top_n: int,
    k: int = 12,
    num_features: int = 128,
    max_iter: int = 8,
) -> DataFrame:
    """Return each user's ``top_n`` unseen items by peer-group popularity, with their ``rank``.

    ``usage`` has one row per ``user`` and ``item``, with the item's ``kind``, the number of
    ``uses``, and a ``strength`` giving the row's contribution to the item's popularity score.

    To avoid user-user and user-item cross joins, items are ranked once per peer group. A user
    with n items only needs the first ``n + top_n`` of that ranking as candidates.
    """
    usage = materialize(usage)
    item_counts = usage.groupBy("user").agg(row_count("held"))
    users = materialize(
        cluster_users(usage, k, num_features, max_iter).join(item_counts, "user")
    )

    peer_strengths = lookup(usage, users, ["user"]).select("peers", "item", "strength")
    market_strengths = (
        usage.groupBy("item")
        .agg((F.sum("strength") * MARKET_WEIGHT).alias("strength"))
        .withColumn("peers", F.expr(f"explode(sequence(0, {k - 1}))"))
    )
    scores = (
        peer_strengths.unionByName(market_strengths)
        .groupBy("peers", "item")
        .agg(F.sum("strength").alias("score"))
    )
    rankings = ordered_groups(
        scores, ["peers"], [F.desc("score"), "item"]
    ).with_position("place")

    candidate_ranks = repeat_rows(users, F.col("held") + top_n, "place")
    candidates = lookup(
        candidate_ranks, materialize(rankings.rows), ["peers", "place"], "inner"
    )
    unseen_items = candidates.join(usage, ["user", "item"], "anti")
    recommendations = top_n_per_group(
        unseen_items, ["user"], "score", "item", top_n, rank="rank"
    )
    return recommendations.select("user", "rank", "item")
