"""Queries that train and apply models on the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.times import timestamp_literal
from strongroom.learning.anomalies import flag_anomalies, count_hourly_arrivals
from strongroom.learning.churn import score_churn
from strongroom.learning.recommendations import recommend
from strongroom.learning.segments import segment_users
from strongroom.marts.content import filter_complete_actions
from strongroom.plans.layouts import STG_EVENTS
from strongroom.plans.model import LINK_ACTION, LINK_LOGIN, SAT_USER_PROFILE
from strongroom.sources.inputs import read_for_parsing, read_table, read_tables

# Models train only on events before this time. Later events are held out for evaluation.
CUTOFF = datetime(2024, 2, 26)


def content_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend ten unseen items to each user, based on the activity of similar users."""
    actions = filter_complete_actions(read_table(spark, data_dir, LINK_ACTION))
    return recommend(actions.filter(F.col("event_dts") < timestamp_literal(cutoff)))


def churn_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each recently active user's probability of churning in the two weeks from the cutoff."""
    return score_churn(
        *read_tables(spark, data_dir, LINK_ACTION, LINK_LOGIN, SAT_USER_PROFILE), cutoff
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four behavioural segments by their distribution of action types."""
    return segment_users(read_table(spark, data_dir, LINK_ACTION))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify hourly traffic per event type and platform as `normal`, `outage`, `flood` or `replay_storm`."""
    stage = read_for_parsing(spark, data_dir, STG_EVENTS)
    return flag_anomalies(
        count_hourly_arrivals(
            stage, *read_tables(spark, data_dir, LINK_LOGIN, LINK_ACTION)
        )
    )
