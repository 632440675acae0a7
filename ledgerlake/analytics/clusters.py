"""Cluster customers by their mix of transaction types.

Transaction types are unvalidated text, so their cardinality is unbounded. Profiles and centroids are therefore
stored sparsely, with one row per type present. Only a few values per cluster are collected to the driver.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.measures import zero_if_null
from ledgerlake.functions.nulls import all_not_null
from ledgerlake.operators.joins import join_skewed
from ledgerlake.sources.scratch import Scratch

# Number of hash buckets for transaction types in the feature vectors used to initialize the clusters.
SKETCH_WIDTH = 64
# Squared distances within this tolerance count as a tie and don't trigger reassignment.
_TIE_TOLERANCE = 1e-12


def customer_behaviour_clusters(
    silver: DataFrame, k: int = 4, min_converged_share: float = 0.99
) -> DataFrame:
    """Run k-means on transaction type shares and return each customer's cluster and distance to its centroid.

    Produces ``k`` non-empty clusters, or one per distinct profile if there are fewer. Iterates until at least
    ``min_converged_share`` of the customers are assigned to their nearest centroid. Each iteration lowers the sum of
    squared distances, which guarantees termination.
    """
    result_scratch = Scratch(silver.sparkSession, "clusters")
    with Scratch(silver.sparkSession, "profiles") as scratch, Scratch(
        silver.sparkSession, "passes"
    ) as checkpoints:
        customers, shares = _build_profiles(silver, scratch)
        k = customers.select("profile").distinct().limit(k).count()
        assignments = _initialize_clusters(shares, k)
        while assignments is not None:
            distances = checkpoints.keep_only(
                _compute_centroid_distances(shares, assignments)
            )
            assignments = _reassign_clusters(distances, k, min_converged_share)
        clustered = customers.join(distances, "profile").withColumn(
            "distance", F.sqrt("own")
        )
        return result_scratch.keep(
            clustered.select(
                "customer_id", "transaction_count", "cluster_id", "distance"
            )
        )


def _build_profiles(silver: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Return each customer's ``profile`` (a 128-bit digest), and each profile's ``weight`` and per-type ``share``."""
    transactions = silver.filter(
        all_not_null("transaction_id", "customer_id", "transaction_type")
    )
    counts = scratch.keep(
        transactions.groupBy("customer_id", "transaction_type").count()
    )
    totals = counts.groupBy("customer_id").agg(
        F.sum("count").alias("transaction_count")
    )
    shares = join_skewed(counts, totals, ["customer_id"]).withColumn(
        "share", F.expr("count / transaction_count")
    )
    digest = F.array(
        *[
            F.bit_xor(F.xxhash64(F.lit(seed), "transaction_type", "share"))
            for seed in (1, 2)
        ]
    )
    customers = scratch.keep(
        shares.groupBy("customer_id", "transaction_count").agg(digest.alias("profile"))
    )
    profiles = customers.groupBy("profile").agg(
        F.min("customer_id").alias("customer_id"), F.count("*").alias("weight")
    )
    profile_shares = shares.join(profiles, "customer_id").select(
        "profile", "weight", "transaction_type", "share"
    )
    return customers, scratch.keep(profile_shares)


def _initialize_clusters(shares: DataFrame, k: int) -> DataFrame:
    """Return ``profile``, ``weight`` and ``cluster_id`` from MLlib k-means on hashed types. Clusters may be empty."""
    hashed_profiles = (
        shares.groupBy(
            "profile",
            "weight",
            F.pmod(F.hash("transaction_type"), F.lit(SKETCH_WIDTH)).alias("position"),
        )
        .agg(F.sum("share").alias("share"))
        .groupBy("profile", "weight")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("position", "share"))).alias(
                "sketch"
            )
        )
    )
    if k < 2:
        return hashed_profiles.select("profile", "weight", F.lit(0).alias("cluster_id"))
    dense = F.transform(
        F.lit(list(range(SKETCH_WIDTH))),
        lambda position: zero_if_null(F.col("sketch")[position]),
    )
    hashed_profiles = hashed_profiles.withColumn("features", array_to_vector(dense))
    model = KMeans(
        k=k, seed=0, weightCol="weight", predictionCol="cluster_id", tol=1e-3
    ).fit(hashed_profiles)
    return model.transform(hashed_profiles).select("profile", "weight", "cluster_id")


def _compute_centroid_distances(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add ``own``, the squared distance to the assigned centroid, and ``nearest``, a (square, cluster_id) struct."""
    members = shares.join(assignments.drop("weight"), "profile")
    # Small enough to broadcast: one row per cluster.
    cluster_sizes = F.broadcast(
        assignments.groupBy("cluster_id").agg(F.sum("weight").alias("size"))
    )
    centroids = (
        members.groupBy("cluster_id", "transaction_type")
        .agg(F.expr("sum(share * weight) AS mass"))
        .join(cluster_sizes, "cluster_id")
        .withColumn("mean", F.col("mass") / F.col("size"))
    )
    sq_distances = [F.lit(None).cast("struct<square:double,cluster_id:int>")]
    for cluster_id, n_types, sq_norm in (
        centroids.groupBy("cluster_id")
        .agg(F.count("*"), F.sum(F.pow("mean", 2)))
        .collect()
    ):
        mean = F.col("means")[cluster_id]
        # Types in the centroid but not in the profile contribute the remainder of the centroid's squared norm.
        residual = F.when(
            F.count(mean) < n_types,
            F.greatest(sq_norm - zero_if_null(F.sum(mean * mean)), F.lit(0.0)),
        )
        sq_distance = F.sum(
            F.pow(F.col("share") - zero_if_null(mean), 2)
        ) + zero_if_null(residual)
        sq_distances.append(
            F.struct(sq_distance.alias("square"), F.lit(cluster_id).alias("cluster_id"))
        )
    means = F.map_from_entries(F.collect_list(F.struct("cluster_id", "mean"))).alias(
        "means"
    )
    assigned_sq_distance = F.filter(
        "squares", lambda entry: entry["cluster_id"] == F.col("cluster_id")
    )[0]["square"]
    return (
        join_skewed(
            members,
            centroids.groupBy("transaction_type").agg(means),
            ["transaction_type"],
        )
        .groupBy(*assignments.columns)
        .agg(F.array(*sq_distances).alias("squares"))
        .select(
            *assignments.columns,
            assigned_sq_distance.alias("own"),
            F.array_min("squares").alias("nearest"),
        )
    )


def _reassign_clusters(
    distances: DataFrame, k: int, min_converged_share: float
) -> DataFrame | None:
    """Return the next assignments, or None if converged. An empty cluster is reseeded with the farthest profile."""
    is_converged = F.col("own") <= F.col("nearest.square") + _TIE_TOLERANCE
    used_clusters, customer_count, converged_count, farthest_profile = distances.agg(
        F.collect_set("cluster_id"),
        zero_if_null(F.sum("weight")),
        zero_if_null(F.sum(F.when(is_converged, F.col("weight")))),
        F.max(F.struct("own", "profile"))["profile"],
    ).first()
    if empty_clusters := set(range(k)) - set(used_clusters):
        new_cluster_id = F.when(
            F.col("profile") == F.lit(farthest_profile), min(empty_clusters)
        )
    elif converged_count < min_converged_share * customer_count:
        new_cluster_id = F.when(~is_converged, F.col("nearest.cluster_id"))
    else:
        return None
    return distances.select(
        "profile",
        "weight",
        new_cluster_id.otherwise(F.col("cluster_id")).alias("cluster_id"),
    )
