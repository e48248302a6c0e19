"""Behavioural segmentation using k-means on each user's distribution of action types."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.plans.events import ACTION_TYPES
from strongroom.session import run_concurrently
from strongroom.sources.scratch import materialize

_SHARE_COLUMNS = {action_type: f"{action_type}_share" for action_type in ACTION_TYPES}


def segment_users(
    actions: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each user's action count, share of each action type and a `segment_no` from clustering those shares.

    k-means can converge to a poor local optimum, so it is fitted with `num_runs` seeds and the lowest-cost model is kept.
    Segments are numbered by ascending share of views, so the numbering is stable across runs.
    """
    shares = [
        (F.count_if(F.col("action_type") == action_type) / F.count("*")).alias(name)
        for action_type, name in _SHARE_COLUMNS.items()
    ]
    valid_actions = actions.dropna(subset=["user_hk"]).filter(
        F.col("action_type").isin(*ACTION_TYPES)
    )
    users = materialize(
        valid_actions.groupBy("user_hk").agg(F.count("*").alias("actions"), *shares),
        "mixes",
    )
    # Spark's k-means fails unless initialization finds k distinct points. Each init step finds at least one.
    k = users.select(*_SHARE_COLUMNS.values()).distinct().limit(num_segments).count()
    if k < 2:
        return users.withColumn("segment_no", F.lit(0))
    user_features = users.withColumn(
        "features", array_to_vector(F.array(*_SHARE_COLUMNS.values()))
    )
    estimators = [KMeans(k=k, initSteps=k, seed=seed) for seed in range(num_runs)]
    models = run_concurrently(
        actions.sparkSession, lambda estimator: estimator.fit(user_features), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_numbers = F.lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    return best_model.transform(user_features).select(
        *users.columns, F.get(segment_numbers, "prediction").alias("segment_no")
    )
