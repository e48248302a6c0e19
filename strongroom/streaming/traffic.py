"""Message counts per event-time window, updated as late messages arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.ingest.messages import ENVELOPE_KEYS, stageable
from strongroom.operators.stacking import union_all
from strongroom.plans.events import event_text
from strongroom.plans.layouts import (
    EVENT_TYPE,
    Layout,
    hash_field,
    number_field,
    time_field,
)
from strongroom.plans.model import LOAD_INTERVAL
from strongroom.session import cached
from strongroom.sources.state import (
    DayPartitionedTable,
    DayFilter,
    UpsertTable,
    epoch_day,
    get_count_and_day_filter,
)
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.job import StreamJob

_GROUP_COLUMNS = ("window_start", "event_type")
_MEASURES = ("messages", "event_ids", "late_messages")
_SEEN_IDS = Layout(
    "seen_ids",
    (hash_field("seen_hk"), time_field("window_start"), EVENT_TYPE),
    ("seen_hk",),
)
_COUNTS = Layout(
    "counts",
    (time_field("window_start"), EVENT_TYPE, *map(number_field, _MEASURES)),
    _GROUP_COLUMNS,
)


class EventCounts(StreamJob):
    """Counts messages, distinct event ids and late messages for each window and event type."""

    name = "event_counts"

    def __init__(
        self,
        warehouse: Warehouse,
        window: timedelta = timedelta(minutes=5),
        late_after: timedelta = LOAD_INTERVAL,
    ):
        super().__init__(warehouse)
        self.window = window
        self.late_after = late_after
        self.seen_ids = DayPartitionedTable(
            self.spark, f"{self.path}/seen_ids", _SEEN_IDS, epoch_day("window_start")
        )
        self.counts = UpsertTable(
            self.spark, f"{self.path}/counts", _COUNTS, day=epoch_day("window_start")
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        timestamped_events = stageable(messages, ("event_id", *ENVELOPE_KEYS)).dropna(
            subset=["event_dts"]
        )
        return timestamped_events.select(
            F.window("event_dts", f"{self.window.total_seconds()} seconds")[
                "start"
            ].alias("window_start"),
            "event_type",
            event_text("event_id"),
            (F.col("broker_ts") - F.col("event_dts") > F.lit(self.late_after)).alias(
                "is_late"
            ),
        )

    def store(self, batch: DataFrame, label: str) -> None:
        with cached(batch):
            dedup_key = F.md5(F.to_json(F.struct(*_GROUP_COLUMNS, "event_id"))).alias(
                "seen_hk"
            )
            batch_ids = (
                batch.dropna(subset=["event_id"])
                .select(dedup_key, *_GROUP_COLUMNS)
                .distinct()
            )
            row_count, day_filter = get_count_and_day_filter(batch, "window_start")
            existing_ids = self.seen_ids.read_days(day_filter)
            new_ids_part = self.seen_ids.append_absent(
                batch_ids, label=label, at_most=row_count, among=existing_ids
            )
            self.counts.upsert(
                self._changed_counts(
                    batch, self.seen_ids.read([new_ids_part]), day_filter
                ),
                label,
            )
        self.seen_ids.fold()

    def read(self) -> DataFrame:
        return self.counts.read()

    def _changed_counts(
        self, batch: DataFrame, new_ids: DataFrame, day_filter: DayFilter
    ) -> DataFrame:
        """Return updated totals for the batch's windows by adding its counts to the stored counts."""
        windows = batch.select("window_start").distinct()
        partial_counts = [
            self.counts.read(
                day_filter,
                lambda changes: changes.join(windows, "window_start", "left_semi"),
            ),
            batch.selectExpr(
                *_GROUP_COLUMNS, "1 AS messages", "int(is_late) AS late_messages"
            ),
            new_ids.selectExpr(*_GROUP_COLUMNS, "1 AS event_ids"),
        ]
        sum_exprs = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _MEASURES
        ]
        return union_all(partial_counts).groupBy(*_GROUP_COLUMNS).agg(*sum_exprs)
