"""Run streaming jobs by replaying an archived topic from a data folder into a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.audit.staged import count_link_deliveries
from strongroom.audit.stored import build_run_log
from strongroom.functions.times import utc_now
from strongroom.operators.stacking import union_with_label
from strongroom.plans.events import event_text, with_parsed_event
from strongroom.plans.layouts import (
    APP_EVENTS,
    CONSUMER_OFFSETS,
    POSITION_COLUMNS,
    STG_EVENTS,
    TOPIC_MESSAGES,
)
from strongroom.plans.model import (
    HUB_CONTENT,
    HUB_USER,
    LINKS,
    REGULAR_TABLES,
    SAT_USER_PROFILE,
)
from strongroom.sources.inputs import read_table, read_tables, copy_to_temp_warehouse
from strongroom.sources.scratch import create_scratch_path
from strongroom.sources.topics import FolderTopic, Topic
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.journeys import LoginConversions, UserSessions
from strongroom.streaming.profiles import (
    CurrentProfiles,
    EnrichedActions,
    ProfileHistory,
)
from strongroom.streaming.traffic import EventCounts
from strongroom.streaming.vault import StageLoader, VaultService, publish_and_consume


def publish_and_stage(
    spark: SparkSession,
    data_dir: str,
    topic: Topic | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the application's events, consume them into the staging table, and return the decoded staged rows."""
    warehouse = warehouse or Warehouse.temporary(spark)
    topic = topic or FolderTopic(spark, create_scratch_path(spark, "topic"))
    publish_and_consume(read_table(spark, data_dir, APP_EVENTS), topic, warehouse)
    stage_cols = {"event_type": F.col("event_type"), "event_ts": F.col("event_dts")}
    decoded_cols = [
        stage_cols.get(
            field.name,
            event_text(field.source).try_cast(field.data_type).alias(field.name),
        )
        for field in APP_EVENTS.fields
    ]
    return with_parsed_event(warehouse.stage.read()).select(
        *decoded_cols, "is_processed"
    )
