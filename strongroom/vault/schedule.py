"""Fixed-interval scheduling for the vault load. Rows staged by any writer are loaded at the next tick."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from strongroom.functions.times import timestamp_literal, utc_now
from strongroom.plans.layouts import LOAD_RUNS
from strongroom.plans.model import LOAD_INTERVAL
from strongroom.sources.lease import LeaseHeldError, LeaseLostError
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.load import LoadReport

log = logging.getLogger(__name__)

RETRY_DELAY = timedelta(minutes=1)

_TRANSIENT_ERRORS = (
    PySparkException,
    Py4JError,
    OSError,
    LeaseHeldError,
    LeaseLostError,
)


class Clock:
    """The UTC wall clock."""

    def now(self) -> datetime:
        return utc_now()

    def wait_until(self, target_time: datetime) -> None:
        time.sleep(max((target_time - self.now()).total_seconds(), 0))


@dataclass(frozen=True)
class LoadSchedule:
    """Calls `load` with the time of each tick, and logs each run in the warehouse's `load_runs`.

    Ticks are aligned to multiples of `interval`. Ticks missed during a run or scheduler downtime are not backfilled.
    A failed run is retried after `retry_delay`; once retries are exhausted, its rows stay pending until the next tick.
    """

    warehouse: Warehouse
    load: Callable[[datetime], LoadReport]
    interval: timedelta = LOAD_INTERVAL
    retries: int = 1
    retry_delay: timedelta = RETRY_DELAY
    clock: Clock = field(default_factory=Clock)

    def serve(
        self, should_continue: Callable[[datetime], bool] = lambda tick: True
    ) -> None:
        """Run the load at each upcoming tick until `should_continue` returns False for one."""
        tick = self._next_tick(self._last_served())
        while should_continue(tick):
            self.clock.wait_until(tick)
            outcome = self._run(tick)
            try:
                self._record(tick, *outcome)
            except _TRANSIENT_ERRORS:
                log.exception("Couldn't log the run of %s", tick)
            tick = self._next_tick(tick)

    def _last_served(self) -> datetime:
        runs = self.warehouse.table(LOAD_RUNS)
        last_tick = (
            runs.read(runs.parts()[-1:])
            .agg(F.max("tick_dts").cast("string"))
            .first()[0]
        )
        return datetime.fromisoformat(last_tick) if last_tick else datetime.min

    def _next_tick(self, last_tick: datetime) -> datetime:
        earliest = max(self.clock.now(), last_tick + timedelta.resolution)
        return earliest + (datetime.min - earliest) % self.interval

    def _run(self, tick: datetime) -> tuple[str, int, LoadReport]:
        for attempt in range(1, self.retries + 2):
            if attempt > 1:
                self.clock.wait_until(self.clock.now() + self.retry_delay)
            try:
                report = self.load(tick)
                return "loaded" if report.rows else "idle", attempt, report
            except _TRANSIENT_ERRORS as error:
                log.error(
                    "Attempt %d at the run of %s failed: %s", attempt, tick, error
                )
        return "failed", self.retries + 1, LoadReport()

    def _record(
        self, tick: datetime, status: str, attempts: int, report: LoadReport
    ) -> None:
        values = [
            timestamp_literal(tick),
            *map(F.lit, (status, attempts, report.rows, report.bad_rows)),
        ]
        run_record = (
            self.warehouse.spark.range(1, numPartitions=1)
            .select(values)
            .toDF(*LOAD_RUNS.columns)
        )
        self.warehouse.table(LOAD_RUNS).append(run_record)
