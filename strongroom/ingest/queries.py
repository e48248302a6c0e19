"""Ingestion jobs and reports that run on the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.ingest.archive import archive_stage, summarize_storage_by_date
from strongroom.ingest.messages import (
    validate_messages,
    decode,
    encode_events,
    extract_message_fields,
)
from strongroom.ingest.replay import replay_repairs, build_replay_report
from strongroom.ingest.views import (
    summarize_backlog,
    compute_daily_lateness,
    profile_payload_keys,
    parse_typed_events,
)
from strongroom.plans.events import (
    ACTION,
    LOGIN,
    PLATFORM_UPDATE,
    PROFILE_UPDATE,
    event_text,
    with_parsed_event,
)
from strongroom.plans.layouts import (
    APP_EVENTS,
    CONSUMER_OFFSETS,
    MESSAGE_REPAIRS,
    POSITION_COLUMNS,
    STG_EVENTS,
    TOPIC_MESSAGES,
    TRACED_STG_EVENTS,
)
from strongroom.sources.inputs import (
    read_for_parsing,
    read_table,
    read_tables,
    copy_to_temp_warehouse,
)
from strongroom.sources.scratch import materialize, create_scratch_path
from strongroom.sources.topics import FolderTopic, Topic
from strongroom.sources.warehouse import Warehouse

ARCHIVE_BEFORE = datetime(2024, 3, 9)


def publish_events(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Publish application events as unkeyed JSON messages and return the messages read back from the topic."""
    topic = topic or FolderTopic(spark, create_scratch_path(spark, "topic"))
    topic.publish(encode_events(read_table(spark, data_dir, APP_EVENTS)))
    return decode(topic.read(), ("event_id", "event_type", "timestamp")).select(
        event_text("event_id"),
        event_text("event_type"),
        event_text("timestamp").alias("timestamp_text"),
        F.size(F.json_object_keys("payload")).alias("key_count"),
        F.col("payload").alias("message"),
    )


def stage_archive(
    spark: SparkSession, data_dir: str, cutoff: datetime = ARCHIVE_BEFORE
) -> DataFrame:
    """Archive processed rows staged before `cutoff`, then summarize stage and archive storage per load date."""
    warehouse = copy_to_temp_warehouse(spark, data_dir, STG_EVENTS)
    archive_path = warehouse.path_of("stage_archive")
    archive_stage(warehouse.stage, archive_path, cutoff)
    return summarize_storage_by_date(warehouse.stage, archive_path)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's event fields as strings, distinguishing missing business keys from null ones."""
    return extract_message_fields(read_for_parsing(spark, data_dir, TOPIC_MESSAGES))


def typed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged logins as a typed table."""
    return parse_typed_events(read_for_parsing(spark, data_dir, STG_EVENTS), LOGIN)


def typed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged actions as a typed table."""
    return parse_typed_events(read_for_parsing(spark, data_dir, STG_EVENTS), ACTION)


def typed_profile_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged profile updates as a typed table."""
    return parse_typed_events(
        read_for_parsing(spark, data_dir, STG_EVENTS), PROFILE_UPDATE
    )


def typed_platform_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged platform updates as a typed table."""
    return parse_typed_events(
        read_for_parsing(spark, data_dir, STG_EVENTS), PLATFORM_UPDATE
    )


def pending_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether any rows are pending, along with the size and age of the backlog."""
    return summarize_backlog(read_table(spark, data_dir, STG_EVENTS))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and their JSON types per event type to detect schema drift."""
    return profile_payload_keys(read_for_parsing(spark, data_dir, STG_EVENTS))


def stage_lateness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion latency and out-of-order event counts per load date and event type."""
    return compute_daily_lateness(read_table(spark, data_dir, STG_EVENTS))
