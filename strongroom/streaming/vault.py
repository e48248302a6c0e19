"""Streaming jobs that stage topic messages and load them into the vault."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from strongroom.functions.times import utc_now
from strongroom.ingest.messages import encode_events
from strongroom.ingest.staging import stage_messages
from strongroom.plans.feeds import DEFAULT_RECORD_SOURCE, Stamp, VaultTable
from strongroom.plans.model import LOAD_INTERVAL, REGULAR_TABLES
from strongroom.sources.database import Database
from strongroom.sources.topics import Topic
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.job import StreamJob
from strongroom.vault.delivery import mirror_vault
from strongroom.vault.load import LoadReport, load_pending
from strongroom.vault.schedule import RETRY_DELAY, LoadSchedule


class StageLoader(StreamJob):
    """Appends every message exactly once to either the staging table or the dead-letter table."""

    name = "stage_loader"

    def store(self, batch: DataFrame, label: str) -> None:
        stage_messages(self.warehouse, batch, label)

    def read(self) -> DataFrame:
        return self.warehouse.stage.read()


class VaultService(StageLoader):
    """Stages each batch, loads pending rows, and replicates new vault rows to a database if one is configured.

    Shares its checkpoint with `StageLoader`, so a warehouse can switch between the two.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        tables: Sequence[VaultTable] = REGULAR_TABLES,
        database: Database | None = None,
        record_source: str = DEFAULT_RECORD_SOURCE,
    ):
        super().__init__(warehouse)
        self.tables = tables
        self.database = database
        self.record_source = record_source

    def serve(
        self,
        topic: Topic,
        interval: timedelta = LOAD_INTERVAL,
        retry_delay: timedelta = RETRY_DELAY,
        should_continue: Callable[[datetime], bool] = lambda tick: True,
    ) -> None:
        """Stage the topic continuously and run scheduled loads until `should_continue` returns False for a tick.

        Loads run whether or not messages arrive, so they also pick up rows staged by other writers. A failed load
        doesn't stop the service. A streaming query failure does, and is re-raised.
        """
        staging_query = StageLoader(self.warehouse).start(topic, interval / 2)
        try:
            schedule = LoadSchedule(
                self.warehouse, self.load, interval, retry_delay=retry_delay
            )
            schedule.serve(
                lambda tick: staging_query.isActive and should_continue(tick)
            )
            if error := staging_query.exception():
                raise error
        finally:
            staging_query.stop()

    def store(self, batch: DataFrame, label: str) -> None:
        """Stage the batch and load it immediately, since catch-up runs have no schedule."""
        super().store(batch, label)
        self.load(utc_now())

    def load(self, run_time: datetime) -> LoadReport:
        report = load_pending(
            self.warehouse, Stamp(run_time, self.record_source), self.tables
        )
        if self.database:
            mirror_vault(self.warehouse, self.database, self.tables)
        return report


def publish_and_consume(events: DataFrame, topic: Topic, warehouse: Warehouse) -> None:
    """Run the application end to end: publish typed events, then consume the topic into the staging table."""
    topic.publish(encode_events(events))
    StageLoader(warehouse).catch_up(topic)
