"""Churn prediction using logistic regression on user activity trends.

The model is trained on a snapshot taken one prediction horizon earlier, whose labels are known by the cutoff.
To prevent leakage, features and training labels use no data from the cutoff onward.
"""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.times import seconds_between, timestamp_literal
from strongroom.operators.stacking import union_with_label
from strongroom.plans.events import ACTION, LOGIN, PROFILE_UPDATE
from strongroom.sources.scratch import materialize

_PAID_LEVELS = ("basic", "premium")


def score_churn(
    actions: DataFrame,
    logins: DataFrame,
    profiles: DataFrame,
    cutoff: datetime,
    lookback_days: int = 28,
    horizon_days: int = 14,
) -> DataFrame:
    """Predict the churn probability of each user with an action in the `lookback_days` before `cutoff`.

    Churn means no actions in the next `horizon_days`. `churned` is the outcome observed in the available data.
    """
    events = union_with_label(
        "event_type",
        {
            ACTION: actions.select("user_hk", "event_dts"),
            LOGIN: logins.select("user_hk", "event_dts"),
            PROFILE_UPDATE: profiles.select(
                "user_hk", F.col("valid_from").alias("event_dts"), "subscription_level"
            ),
        },
    ).dropna(subset=["user_hk", "event_dts"])
    snapshots = materialize(
        _build_feature_snapshots(events, cutoff, lookback_days, horizon_days), "churn"
    )
    snapshots = snapshots.withColumn("features", array_to_vector("features"))
    training_set = snapshots.filter("is_past")
    scoring_set = snapshots.filter("NOT is_past")

    num_examples, num_churned = training_set.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if 0 < num_churned < num_examples:
        labelled = training_set.withColumn("label", F.col("churned").cast("double"))
        model = LogisticRegression(regParam=0.01, maxIter=30).fit(labelled)
        # Round for reproducibility: the trailing digits depend on task completion order.
        scored = model.transform(scoring_set).withColumn(
            "churn_score", F.round(vector_to_array("probability")[1], 6)
        )
    else:
        scored = scoring_set.withColumn(
            "churn_score", F.lit((num_churned + 1) / (num_examples + 2))
        )
    return scored.select("user_hk", "recent_actions", "churned", "churn_score")


def _build_feature_snapshots(
    events: DataFrame, cutoff: datetime, lookback_days: int, horizon_days: int
) -> DataFrame:
    """Build features and labels for active users as of the cutoff and as of one horizon earlier (`is_past`)."""
    days_ago = (
        seconds_between(F.col("event_dts"), timestamp_literal(cutoff))
        / timedelta(days=1).total_seconds()
    )
    age_days = F.col("days_ago") - F.when(F.col("is_past"), horizon_days).otherwise(0)

    def is_in_lookback(event_type: str, days: float) -> Column:
        return (F.col("event_type") == event_type) & (age_days > 0) & (age_days <= days)

    def days_since_last(condition: Column) -> Column:
        return F.min(F.when(condition, age_days))

    lookbacks = (lookback_days / 8, lookback_days / 4, lookback_days / 2, lookback_days)
    is_prior_update = is_in_lookback(PROFILE_UPDATE, float("inf"))
    is_paid = days_since_last(
        is_prior_update & F.col("subscription_level").isin(*_PAID_LEVELS)
    ) == days_since_last(is_prior_update)
    features = [
        *(
            F.log1p(F.count_if(is_in_lookback(event_type, days)))
            for event_type in (ACTION, LOGIN)
            for days in lookbacks
        ),
        days_since_last(is_in_lookback(ACTION, lookback_days)),
        F.log1p(days_since_last(is_in_lookback(ACTION, lookback_days))),
        F.max(F.when(is_in_lookback(ACTION, lookback_days), age_days)),
        is_paid.eqNullSafe(True).cast("double"),
    ]
    is_action_in_horizon = (
        (F.col("event_type") == ACTION) & (age_days <= 0) & (age_days > -horizon_days)
    )
    return (
        events.withColumn("days_ago", days_ago)
        .withColumn("is_past", F.explode(F.lit([False, True])))
        .groupBy("user_hk", "is_past")
        .agg(
            F.count_if(is_in_lookback(ACTION, lookback_days)).alias("recent_actions"),
            (F.count_if(is_action_in_horizon) == 0).alias("churned"),
            F.array(*features).alias("features"),
        )
        .filter("recent_actions > 0")
    )
