"""The staging table, which stores every consumed event in raw form along with its processing status."""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.plans.layouts import TRACED_STG_EVENTS
from strongroom.sources.tables import Part, Table

_PROCESSED_BY_PREFIX = "PROCESSED_BY_"
_MAX_ID_PREFIX = "IDS_UP_TO_"


def pending(stage_df: DataFrame) -> DataFrame:
    """Return the unprocessed rows. Rows with a null `is_processed` are excluded."""
    return stage_df.filter("is_processed = false")


@dataclass(frozen=True)
class Claim:
    """The staging parts claimed by one run. Parts are immutable, so the run's input never changes."""

    parts: tuple[Part, ...]
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)


class Stage(Table):
    """A staging table that tracks processing with per-part markers instead of row updates.

    The cost of marking is therefore independent of the row count, rows that arrive during a run stay
    pending, and the next run skips processed parts without opening them.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, TRACED_STG_EVENTS)

    def read_with_part(self, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read staging rows with the processed markers applied to `is_processed`."""
        parts = self.parts() if parts is None else parts
        in_unmarked_part = _in_parts(self._without_mark(parts))
        is_marked = ~in_unmarked_part & F.col("is_processed").eqNullSafe(False)
        return (
            super()
            .read_with_part(parts)
            .withColumn("is_processed", is_marked | F.col("is_processed"))
        )

    def read_with_marks_of(self, claim: Claim) -> DataFrame:
        """Read all staging rows, with `marked_now` flagging those that the claim's run marked as processed."""
        marked_by_run = _in_parts(self.flagged(f"{_PROCESSED_BY_PREFIX}{claim.run_id}"))
        parts = self.parts()
        was_pending = F.col("is_processed").eqNullSafe(False)
        is_marked = ~_in_parts(self._without_mark(parts)) & was_pending
        status_columns = {
            "is_processed": is_marked | F.col("is_processed"),
            "marked_now": marked_by_run & was_pending,
        }
        return super().read_with_part(parts).withColumns(status_columns).drop("part")

    def claim(self) -> Claim:
        """Snapshot a run's input: all parts that aren't yet marked as processed."""
        return Claim(tuple(self.unflagged(_PROCESSED_BY_PREFIX)))

    def pending(self, claim: Claim | None = None) -> DataFrame:
        """Return the pending rows of `claim`, or all currently pending rows if it is omitted."""
        return pending(super().read_with_part((claim or self.claim()).parts)).drop(
            "part"
        )

    def mark_processed(self, claim: Claim) -> None:
        self.flag(claim.parts, _PROCESSED_BY_PREFIX, claim.run_id)

    def next_id(self) -> int:
        """Return an ID greater than any ever staged, including those of archived rows."""
        started_parts = self._begun()
        bookmark = self._bookmark(_MAX_ID_PREFIX, started_parts)
        folders_to_scan = (
            *bookmark.lacking,
            *(part.folder for part in started_parts[bookmark.count :]),
        )
        recorded_ids = [
            name.rsplit("_", 1)[1]
            for folder in folders_to_scan
            for name in self.folder.find(f"{folder}/_{_MAX_ID_PREFIX}*")
        ]
        max_id = max(map(int, [bookmark.note or 0, *recorded_ids]))
        if unrecorded_parts := self.unflagged(_MAX_ID_PREFIX):
            max_id = max(
                max_id,
                super().read_with_part(unrecorded_parts).agg(F.max("id")).first()[0]
                or 0,
            )
            self.record_ids(unrecorded_parts, max_id)
        return max_id + 1

    def record_ids(self, parts: Sequence[Part], max_id: int) -> None:
        """Record the table's ID high-water mark after adding `parts`, to avoid scanning them for it later."""
        if unrecorded_parts := [
            part
            for part in parts
            if not self.folder.find(f"{part.folder}/_{_MAX_ID_PREFIX}*")
        ]:
            self.flag(unrecorded_parts, _MAX_ID_PREFIX, str(max_id))

    def rewrite(self, parts: Sequence[Part], df: DataFrame) -> Part:
        """Rewrite `parts`, preserving the ID high-water mark and, if all were processed, the processed status."""
        max_id = self.next_id() - 1
        all_processed = not self._without_mark(parts)
        part = super().rewrite(parts, df)
        self.record_ids([part], max_id)
        if all_processed:
            self.mark_processed(Claim((part,)))
        return part

    def _without_mark(self, parts: Sequence[Part]) -> set[Part]:
        return set(parts).difference(self.flagged(f"{_PROCESSED_BY_PREFIX}*"))


def _in_parts(parts: Iterable[Part]) -> Column:
    return F.col("part").isin([part.name for part in parts])
