"""Cluster attackers by their web request behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, lit

from wardlake.learning.attacker_model import fraction_where
from wardlake.runtime.scratch import materialize

NUM_CLUSTERS = 5
MIN_REQUESTS = 10

_SEED = 17
_MAX_ITERATIONS = 60
_TOLERANCE = 1e-3


def cluster_by_behaviour(
    requests: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    min_requests: int = MIN_REQUESTS,
) -> DataFrame:
    """Cluster sources with at least ``min_requests`` requests, using k-means on four ratios.

    The ratios separate scanners (many 404s), brute-force attempts (POSTs and 401/403 responses)
    and injection attacks (query strings).
    """
    status = col("status_code")
    conditions = {
        "post_share": col("http_method") == "POST",
        "not_found_share": status == 404,
        "denied_share": status.isin(401, 403),
        "query_share": col("url").contains("?"),
    }
    sources = materialize(
        requests.dropna(subset=["src_ip"])
        .groupBy("src_ip")
        .agg(
            count("*").alias("count"),
            *(fraction_where(c).alias(name) for name, c in conditions.items())
        )
        .filter(col("count") >= min_requests)
        .drop("count")
    )
    # MLlib's k-means fails on fewer than two distinct points.
    if len(sources.select(*conditions).distinct().take(2)) < 2:
        return sources.withColumn("cluster_no", lit(0))
    features_df = sources.withColumn("features", array_to_vector(array(*conditions)))
    kmeans = KMeans(
        k=num_clusters,
        seed=_SEED,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        predictionCol="cluster_no",
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
