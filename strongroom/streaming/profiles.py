"""Streaming jobs for user profile history, current profiles and profile-enriched actions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strongroom.ingest.messages import filter_loadable_messages
from strongroom.marts.profiles import get_latest_profiles
from strongroom.operators.lookup import lookup
from strongroom.plans.events import event_text, event_value
from strongroom.plans.layouts import (
    ARRIVAL_ORDER,
    POSITION_COLUMNS,
    POSITION_FIELDS,
    Field,
    Layout,
    hash_field,
    number_field,
    time_field,
)
from strongroom.plans.model import HUB_CONTENT, HUB_USER, LINK_ACTION, SAT_USER_PROFILE
from strongroom.session import cached, default_settings
from strongroom.sources.scratch import materialize
from strongroom.sources.state import UpsertTable
from strongroom.sources.tables import Table
from strongroom.sources.topics import Topic
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.job import StreamJob
from strongroom.vault.history import History

# Keep state on disk rather than on the heap, and checkpoint only the changelog after each micro-batch.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_CURRENT_PROFILES = Layout(
    "profiles",
    (
        hash_field("user_hk"),
        *SAT_USER_PROFILE.attributes,
        time_field("updated_at"),
        number_field("updates"),
    ),
    ("user_hk",),
)
_ENRICHED_ACTIONS = Layout(
    "actions",
    (
        *POSITION_FIELDS,
        hash_field("user_hk"),
        hash_field("content_hk"),
        Field("action_type"),
        time_field("event_dts"),
        Field("known_user", "boolean"),
        Field("known_content", "boolean"),
        *SAT_USER_PROFILE.attributes,
    ),
    POSITION_COLUMNS,
)


class ProfileHistory(StreamJob):
    """SCD Type 2 profile history that inserts late-arriving updates in event-time order."""

    name = "profile_history"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.history = History(self.spark, self.path, SAT_USER_PROFILE)

    def transform(self, messages: DataFrame) -> DataFrame:
        return (
            filter_loadable_messages(messages)
            .filter(SAT_USER_PROFILE.takes())
            .select("event", *ARRIVAL_ORDER)
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        self.history.merge_events(batch_df)

    def read(self) -> DataFrame:
        return self.history.read()


class CurrentProfiles(StreamJob):
    """Maintains each user's latest profile by event time. Spark's state store holds one small row per user."""

    name = "current_profiles"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.profiles = UpsertTable(
            self.spark, f"{self.path}/profiles", _CURRENT_PROFILES
        )

    def start(self, topic: Topic, interval: timedelta | None = None) -> StreamingQuery:
        with default_settings(self.spark, _ROCKSDB_STATE_SETTINGS):
            return super().start(topic, interval)

    def transform(self, messages: DataFrame) -> DataFrame:
        updates = filter_loadable_messages(messages).filter(
            SAT_USER_PROFILE.takes() & F.col("event_dts").isNotNull()
        )
        profile = F.struct(
            *map(event_value, SAT_USER_PROFILE.attributes),
            F.col("event_dts").alias("updated_at"),
        )
        return (
            updates.groupBy(HUB_USER.hash())
            .agg(
                F.max_by(profile, F.struct("event_dts", *ARRIVAL_ORDER)).alias(
                    "latest"
                ),
                F.count("*").alias("updates"),
            )
            .select("user_hk", "latest.*", "updates")
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        # Omit the label: Spark commits its state only if the batch is computed, and repeating the upsert is idempotent.
        self.profiles.upsert(batch_df)

    def read(self) -> DataFrame:
        return self.profiles.read()


class EnrichedActions(StreamJob):
    """Enriches each action message with its user's latest stored profile and whether its keys exist in the vault."""

    name = "enriched_actions"

    def __init__(
        self,
        warehouse: Warehouse,
        users: DataFrame,
        contents: DataFrame,
        profiles: DataFrame,
    ):
        super().__init__(warehouse)
        self.actions = Table(self.spark, f"{self.path}/actions", _ENRICHED_ACTIONS)
        known_users = users.select("user_hk", F.lit(True).alias("known_user"))
        latest_profiles = get_latest_profiles(profiles).select(
            "user_hk", *SAT_USER_PROFILE.attribute_names
        )
        self._users = materialize(
            known_users.join(latest_profiles, "user_hk", "full"), "users"
        )
        self._contents = contents.select(
            "content_hk", F.lit(True).alias("known_content")
        )
        self._user_rows, self._content_rows = (
            self._users.count(),
            self._contents.count(),
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        actions = filter_loadable_messages(messages).filter(LINK_ACTION.takes())
        return actions.select(
            *POSITION_COLUMNS,
            HUB_USER.hash(),
            HUB_CONTENT.hash(),
            event_text("action_type"),
            "event_dts",
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            df = lookup(batch_df, self._users, "user_hk", table_rows=self._user_rows)
            df = lookup(
                df,
                self._contents,
                "content_hk",
                table_rows=self._content_rows,
                keys_like=batch_df,
            )
            self.actions.append(
                df.fillna(False, ["known_user", "known_content"]), label
            )

    def read(self) -> DataFrame:
        return self.actions.read()
