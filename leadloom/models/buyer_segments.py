"""Segment buyers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.dates import days_between
from leadloom.functions.phones import is_valid_phone
from leadloom.settings import SEED
from leadloom.workspace import materialize

RFM_COLUMNS = ("recency_days", "orders", "revenue")


def compute_rfm(orders: DataFrame) -> DataFrame:
    """Compute RFM metrics per valid phone number, with recency relative to the latest order overall."""
    valid_orders = orders.where(is_valid_phone()).where("order_date IS NOT NULL")
    buyers = valid_orders.groupBy("phone").agg(
        F.expr("max(order_date) AS last_order"),
        F.expr("count(*) AS orders"),
        F.expr("sum(price) AS revenue"),
    )
    recency = days_between("last_order", valid_orders.agg(F.max("order_date")).scalar())
    return buyers.withColumn("recency_days", recency).select("phone", *RFM_COLUMNS)


def cluster_buyers(
    orders: DataFrame, n_clusters: int = 5, seed: int = SEED
) -> DataFrame:
    """Return the `compute_rfm` metrics with a k-means `cluster_id`, numbered by ascending spend.

    The metrics are long-tailed, so they are log-transformed and standardized before clustering.
    """
    buyers = materialize(compute_rfm(orders))
    log_cols = [F.log1p(name) for name in RFM_COLUMNS]
    stddev_exprs = [
        F.when(F.min(col) < F.max(col), F.stddev_pop(col)) for col in log_cols
    ]
    count, means, stddevs = buyers.agg(
        F.count("*"), F.array(*map(F.avg, log_cols)), F.array(*stddev_exprs)
    ).first()
    if count == 0:
        return buyers.withColumn("cluster_id", F.lit(0))
    scaled_cols = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, mean, stddev in zip(log_cols, means, stddevs)
    ]
    features_df = buyers.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    model = KMeans(k=n_clusters, seed=seed, maxIter=50, tol=0.005).fit(features_df)

    spend = [
        centroid[RFM_COLUMNS.index("revenue")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(range(len(spend)), key=spend.__getitem__)
    spend_rank = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *buyers.columns, spend_rank.cast("int").alias("cluster_id")
    )


def compute_cluster_centroids(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's `phones` count and its centroid in the original RFM units."""
    centroid_cols = [F.expm1(F.avg(F.log1p(name))).alias(name) for name in RFM_COLUMNS]
    return clustered_df.groupBy("cluster_id").agg(
        F.expr("count(*) AS phones"), *centroid_cols
    )
