"""Streaming state tables, partitioned by day so that a micro-batch reads only the partitions it can affect."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from strongroom.operators.keys import last_per_key
from strongroom.plans.layouts import Field, Layout
from strongroom.sources.scratch import scratch_scope
from strongroom.sources.tables import Part, Table

MAX_PARTS = 64

DayFilter = Callable[[int], bool]
DataFrameFilter = Callable[[DataFrame], DataFrame]


def epoch_day(time_col: Column | str) -> Column:
    """Convert a timestamp to the number of days since 1970-01-01."""
    return F.unix_date(
        (F.col(time_col) if isinstance(time_col, str) else time_col).cast("date")
    )


def get_count_and_day_filter(
    df: DataFrame, time_col: str, margin: timedelta = timedelta()
) -> tuple[int, DayFilter]:
    """Return the row count and a predicate matching the epoch days within `margin` of any row's timestamp."""
    day_bounds = (
        epoch_day(F.col(time_col) - F.lit(margin)),
        epoch_day(F.col(time_col) + F.lit(margin)),
    )
    range_counts = df.groupBy(*day_bounds).count().collect()
    days = {day for first, last, _ in range_counts for day in range(first, last + 1)}
    return sum(count for *_, count in range_counts), days.__contains__


class DayPartitionedTable(Table):
    """A table whose parts are partitioned by `day`, with each file sorted by `order`.

    `day` may be a generator expression such as `explode`, which writes a row to several partitions.
    """

    folder_columns = {"part": "string", "day": "integer"}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: Layout,
        day: Column,
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path, spec)
        self._day, self._order = day, order

    def read_days(
        self, day_filter: DayFilter, parts: Sequence[Part] | None = None
    ) -> DataFrame:
        """Like `read_with_part`, but prune partitions by `day_filter` before listing or opening their files."""
        folders = {part.folder for part in (self.parts() if parts is None else parts)}
        pairs = (name.split("/day=") for name in self.folder.find("part=*/day=*"))
        return self._read_folders(
            [
                f"{part}/day={day}"
                for part, day in pairs
                if part in folders and day_filter(int(day))
            ]
        )

    def fold(self, max_parts: int = MAX_PARTS) -> None:
        """Compact the latest parts if the table has more than `max_parts`."""
        if latest_parts := self.parts_to_fold(max_parts):
            self.rewrite(latest_parts, self.read(latest_parts))

    def parts_to_fold(self, max_parts: int) -> list[Part]:
        """Select the parts to compact if the table has more than `max_parts`.

        Takes the latest two and works backwards, stopping before a part larger than all selected parts combined.
        """
        remaining = self.parts()
        selected = []
        total_bytes = 0
        if len(remaining) > max_parts:
            while remaining and (
                (size := self.folder.size(remaining[-1].folder)) <= total_bytes
                or len(selected) < 2
            ):
                selected.append(remaining.pop())
                total_bytes += size
        return selected[::-1]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        rebalanced_df = df.withColumn("day", self._day).hint("rebalance", "day")
        return rebalanced_df.sortWithinPartitions(
            "day", *self._order
        ).write.partitionBy("day")


class UpsertTable:
    """A merge-on-read table: an upsert writes only the changed rows, and reads return the latest row per key.

    A change with `is_deleted` set to true is a tombstone for its key. A change applies only to its own `day`
    partition, so a row that moves to another day must be deleted from the old partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: Layout,
        max_parts: int = MAX_PARTS,
        day: Column | None = None,
    ):
        self.layout = spec
        self.max_parts = max_parts
        changelog_spec = Layout(
            spec.name, (*spec.fields, Field("is_deleted", "boolean"))
        )
        self.changes = DayPartitionedTable(
            spark, path, changelog_spec, F.lit(0) if day is None else day, spec.key
        )

    def is_new(self) -> bool:
        return not self.changes.parts()

    def read(
        self,
        day_filter: DayFilter | None = None,
        key_filter: DataFrameFilter | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally pruned by `day_filter`. `key_filter` selects keys before the shuffle."""
        df = (
            self.changes.read_days(day_filter)
            if day_filter
            else self.changes.read_with_part()
        )
        return (
            self._latest(key_filter(df) if key_filter else df)
            .filter("is_kept")
            .select(self.layout.columns)
        )

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Upsert `df`, which must have at most one new row per key. Idempotent when `label` is given.

        A new row takes precedence over a tombstone for the same key in the same write.
        """
        self.changes.append(df, label)
        if parts := self.changes.parts_to_fold(self.max_parts):
            compacted_df = self._latest(self.changes.read_with_part(parts), "day")
            # Tombstones are needed only while earlier parts may still contain the deleted rows.
            retained_df = (
                compacted_df.filter("is_kept") if parts[0].first == 1 else compacted_df
            )
            self.changes.rewrite(
                parts, retained_df.select(self.changes.layout.columns).distinct()
            )

    def follow(
        self, log: Table, compute_changes: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert the changes computed from the rows appended to `log` since the last call.

        Each upsert is labelled with the last part of `log` that it covers, so a job that stopped between
        writing the log and this table resumes where it left off.
        """
        applied_parts = self.changes.parts()
        last_applied = int(applied_parts[-1].label) if applied_parts else 0
        new_parts = [part for part in log.parts() if part.last > last_applied]
        if new_parts:
            with scratch_scope():
                self.upsert(
                    compute_changes(log.read(new_parts)), str(new_parts[-1].last)
                )

    def _latest(self, changes_df: DataFrame, *extra_keys: str) -> DataFrame:
        flagged_df = changes_df.withColumn("is_kept", F.expr("is_deleted IS NOT TRUE"))
        return last_per_key(
            flagged_df, [*self.layout.key, *extra_keys], ["part", "is_kept"]
        )
