"""The vault load: validate staged rows, insert missing keys, and only then mark the rows as processed.

Writes are idempotent: each inserts only keys missing from its table, keeping the first row to arrive. A load can
therefore be repeated, split into batches, or interrupted at any point and rerun with the same result. A lease
prevents concurrent loads from inserting the same key.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.times import timestamp_literal
from strongroom.operators.lookup import fits_broadcast, lookup
from strongroom.plans.events import select_event_fields, with_parsed_event
from strongroom.plans.feeds import (
    Hub,
    Satellite,
    Stamp,
    VaultTable,
    group_by_load_order,
)
from strongroom.plans.model import REGULAR_TABLES
from strongroom.plans.rules import (
    is_loadable,
    required_event_keys,
    meets_rules,
    rejection,
)
from strongroom.session import run_concurrently
from strongroom.sources.lease import Lease
from strongroom.sources.scratch import materialize, scratch_scope
from strongroom.sources.stage import Claim
from strongroom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

OnError = Literal["quarantine", "fail"]


class LoadReport(NamedTuple):
    """Load metrics: the number of staged rows read, the number that failed validation, and the first invalid id."""

    rows: int = 0
    bad_rows: int = 0
    first_bad_id: int | None = None


class UnloadableRowsError(ValueError):
    """Raised before anything is written when a load with `on_error="fail"` finds invalid rows."""

    def __init__(self, report: LoadReport, first_reason: str):
        super().__init__(
            f"{report.bad_rows} of {report.rows} stage rows can't be loaded; "
            f"the first is id {report.first_bad_id} ({first_reason})"
        )
        self.report = report


class MissingHubRowError(ValueError):
    """Raised when a satellite's foreign key has no matching row in its hub."""


@dataclass(frozen=True)
class Batch:
    """Parsed and validated staged rows, with methods to quarantine or insert them."""

    warehouse: Warehouse
    events: DataFrame
    report: LoadReport
    feeding_rows: Mapping[VaultTable, int]
    stamp: Stamp

    def refuse_bad_rows(self) -> None:
        if self.report.bad_rows:
            first_bad_row = (
                self.events.filter(F.col("id") == self.report.first_bad_id)
                .select("reason")
                .first()
            )
            raise UnloadableRowsError(self.report, first_bad_row.reason)

    def quarantine(self) -> None:
        if self.report.bad_rows:
            bad_events = self.events.filter("reason != ''").withColumn(
                "quarantined_at", timestamp_literal(self.stamp.load_time)
            )
            self.warehouse.quarantine.append_absent(
                bad_events, ["id"], at_most=self.report.bad_rows
            )

    def insert(
        self,
        tables: Sequence[VaultTable],
        before_write: Callable[[], None] = lambda: None,
    ) -> None:
        for table_group in group_by_load_order(tables):
            before_write()
            run_concurrently(
                self.warehouse.spark,
                self._insert,
                filter(self.feeding_rows.get, table_group),
            )

    def _insert(self, table: VaultTable) -> None:
        candidates = table.offers(
            self.events.filter(F.col(f"feeds.{table.name}"))
        ).withColumns(table.stamps(self.stamp))
        if isinstance(table, Satellite) and table.needs_hub_row:
            self._check_hub_rows(table, candidates)
        max_rows = self.feeding_rows[table]
        # Many events may share a few business keys, so count the keys if the event count is too large to broadcast.
        needs_key_count = isinstance(table, Hub) and not fits_broadcast(
            self.warehouse.spark, max_rows
        )
        self.warehouse.table(table).append_absent(
            candidates, table.precedence, at_most=None if needs_key_count else max_rows
        )

    def _check_hub_rows(self, satellite: Satellite, candidates: DataFrame) -> None:
        hub = satellite.hub
        hub_rows = self.warehouse.table(hub).read()
        orphan = (
            candidates.select(hub.key)
            .distinct()
            .join(hub_rows, hub.key, "left_anti")
            .first()
        )
        if orphan:
            raise MissingHubRowError(
                f"{satellite.name} needs the key {orphan[0]}, which {hub.name} lacks"
            )


@contextmanager
def open_batch(
    warehouse: Warehouse,
    stage_rows: DataFrame,
    stamp: Stamp,
    tables: Sequence[VaultTable] = REGULAR_TABLES,
) -> Iterator[Batch]:
    """Parse and validate staged rows once for all `tables`, into a scratch table scoped to the `with` block.

    An unloadable row is excluded from every table. A row that only fails a rule of an extra table (one outside
    `REGULAR_TABLES`) or of that table's hubs is also quarantined, but is excluded only from those tables.
    """
    tables_and_hubs = dict.fromkeys(
        chain.from_iterable((*table.hubs, table) for table in tables)
    )
    extra_tables = [table for table in tables_and_hubs if table not in REGULAR_TABLES]

    def build_routing_flag(table: VaultTable) -> Column:
        is_eligible = F.col("loadable") & table.takes()
        return (
            is_eligible & meets_rules(*table.hubs, table)
            if table in extra_tables
            else is_eligible
        ).alias(table.name)

    is_bad = F.col("reason") != ""
    validated_events = (
        with_parsed_event(
            stage_rows, keys=required_event_keys(*REGULAR_TABLES, *extra_tables)
        )
        .withColumn("reason", rejection(*REGULAR_TABLES, *extra_tables))
        .withColumn("loadable", is_loadable() if extra_tables else ~is_bad)
        .select(
            "id",
            "event_type",
            "reason",
            select_event_fields(required_event_keys(*tables)),
            F.when(is_bad, F.col("payload")).alias("payload"),
            F.struct(*map(build_routing_flag, tables)).alias("feeds"),
        )
    )
    with scratch_scope():
        events = materialize(validated_events, "events")
        count_exprs = (F.count_if(f"feeds.{table.name}") for table in tables)
        stats = events.agg(
            F.count("*"),
            F.count_if(is_bad),
            F.min(F.when(is_bad, F.col("id"))),
            *count_exprs,
        ).first()
        yield Batch(
            warehouse,
            events,
            LoadReport(*stats[:3]),
            dict(zip(tables, stats[3:], strict=True)),
            stamp,
        )


class LoadRun(NamedTuple):
    """A load that holds the warehouse's lease and has claimed a fixed set of staged rows."""

    warehouse: Warehouse
    lease: Lease
    claim: Claim

    def finish(
        self,
        stamp: Stamp,
        tables: Sequence[VaultTable] = REGULAR_TABLES,
        on_error: OnError = "quarantine",
    ) -> LoadReport:
        """Load the claimed rows and mark only those rows as processed."""
        if not self.claim.parts:
            return LoadReport()
        stage = self.warehouse.stage
        report = load_under_lease(
            self.warehouse,
            self.lease,
            stage.pending(self.claim),
            stamp,
            tables,
            on_error,
        )
        stage.mark_processed(self.claim)
        return report


@contextmanager
def start_run(warehouse: Warehouse, lease: Lease | None = None) -> Iterator[LoadRun]:
    """Acquire the lease, then claim the pending rows. Raise `LeaseHeldError` if the lease is already held."""
    with lease or warehouse.load_lease() as acquired_lease:
        yield LoadRun(warehouse, acquired_lease, warehouse.stage.claim())


def load_under_lease(
    warehouse: Warehouse,
    lease: Lease,
    stage_rows: DataFrame,
    stamp: Stamp,
    tables: Sequence[VaultTable] = REGULAR_TABLES,
    on_error: OnError = "quarantine",
) -> LoadReport:
    """Load staged rows, aborting before the next write if the lease has been lost."""
    with open_batch(warehouse, stage_rows, stamp, tables) as batch:
        if on_error == "fail":
            batch.refuse_bad_rows()
        lease.check()
        batch.quarantine()
        batch.insert(tables, lease.check)
        log.info(
            "Loaded %d stage rows and quarantined %d of them",
            batch.report.rows,
            batch.report.bad_rows,
        )
        return batch.report


def load_rows(
    warehouse: Warehouse,
    stage_rows: DataFrame,
    stamp: Stamp | None = None,
    tables: Sequence[VaultTable] = REGULAR_TABLES,
    on_error: OnError = "quarantine",
) -> LoadReport:
    """Load staged rows into `tables`, ignoring their processed flag. On an empty warehouse this is a rebuild."""
    with warehouse.load_lease() as lease:
        return load_under_lease(
            warehouse, lease, stage_rows, stamp or Stamp(), tables, on_error
        )


def load_pending(
    warehouse: Warehouse,
    stamp: Stamp | None = None,
    tables: Sequence[VaultTable] = REGULAR_TABLES,
    on_error: OnError = "quarantine",
) -> LoadReport:
    """Run one incremental load: claim the pending rows, load them, and mark only those rows as processed."""
    with start_run(warehouse) as run:
        return run.finish(stamp or Stamp(), tables, on_error)


def quarantine_unloadable_rows(
    warehouse: Warehouse,
    stamp: Stamp | None = None,
    tables: Sequence[VaultTable] = REGULAR_TABLES,
) -> LoadReport:
    """Move invalid pending rows to the quarantine table so that a load with `on_error="fail"` can succeed."""
    stage = warehouse.stage
    with (
        start_run(warehouse) as (_, _, claim),
        open_batch(warehouse, stage.pending(claim), stamp or Stamp(), tables) as batch,
    ):
        if batch.report.bad_rows:
            batch.quarantine()
            parts = stage.parts_between(claim.parts[0], claim.parts[-1])
            bad_ids = batch.events.filter("reason != ''").select("id")
            remaining_rows = lookup(
                stage.read(parts),
                bad_ids,
                "id",
                "left_anti",
                table_rows=batch.report.bad_rows,
            )
            with warehouse.staging_lease():
                stage.rewrite(parts, remaining_rows)
        return batch.report
