"""Test load scheduling and lease-based mutual exclusion."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest

from strongroom.plans.feeds import Stamp
from strongroom.plans.layouts import LOAD_RUNS
from strongroom.plans.model import HUB_USER, LINK_LOGIN
from strongroom.sources.lease import LeaseHeldError, LeaseLostError
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.load import LoadReport, load_pending, load_under_lease, start_run
from strongroom.vault.schedule import Clock, LoadSchedule
from tests.builders import at, to_multiset, login, make_stage_df

SECOND = timedelta(seconds=1)


class FakeClock(Clock):
    def __init__(self, start):
        self.time = start

    def now(self):
        return self.time

    def wait_until(self, target_time):
        self.time = max(self.time, target_time)


@pytest.fixture
def waiting(spark, warehouse):
    warehouse.stage.append(make_stage_df(spark, [login("a"), login("b", user_id=8)]))
    return warehouse


def test_concurrent_loads_do_not_duplicate_keys(spark, waiting):
    with ThreadPoolExecutor(4) as pool:
        futures = [
            pool.submit(load_pending, Warehouse(spark, waiting.path)) for _ in range(4)
        ]
    assert {type(future.exception()) for future in futures} == {
        type(None),
        LeaseHeldError,
    }
    assert [
        waiting.table(table).read().count() for table in (HUB_USER, LINK_LOGIN)
    ] == [2, 2]


def test_active_run_keeps_lease_and_rejected_run_writes_nothing(waiting):
    with start_run(waiting, waiting.load_lease(duration=2 * SECOND)):
        dirs_before = set(Path(waiting.path).rglob("*/"))
        time.sleep(3)
        with pytest.raises(LeaseHeldError):
            load_pending(waiting)
        assert set(Path(waiting.path).rglob("*/")) == dirs_before


def test_expired_lease_is_taken_over_and_stale_holder_cannot_write(waiting):
    stale_lease = waiting.load_lease(duration=SECOND)
    pending_df = waiting.stage.pending()
    stale_lease.acquire()
    with start_run(waiting, waiting.load_lease(patience=30 * SECOND)) as new_run:
        with pytest.raises(LeaseLostError):
            load_under_lease(waiting, stale_lease, pending_df, Stamp())
        assert new_run.finish(Stamp()).rows == 2
    assert waiting.table(LINK_LOGIN).read().count() == 2


def test_schedule_skips_missed_ticks_and_continues_after_failed_runs(warehouse):
    clock, attempt_times = FakeClock(at(-2)), []

    def fake_load(tick):
        attempt_times.append(clock.now())
        if tick == at(0):
            clock.wait_until(at(12))
        if clock.now() in (at(15), at(16), at(20)):
            raise OSError("made-up outage")
        return LoadReport(rows=0 if tick > at(20) else 3, bad_rows=int(tick == at(0)))

    LoadSchedule(warehouse, fake_load, clock=clock).serve(at(25).__ge__)
    LoadSchedule(warehouse, fake_load, clock=clock).serve(at(25).__ge__)
    clock.wait_until(at(61))
    LoadSchedule(warehouse, fake_load, clock=clock).serve(at(65).__ge__)

    assert attempt_times == list(map(at, (0, 15, 16, 20, 21, 25, 65)))
    runs = [
        (0, "loaded", 1, 3, 1),
        (15, "failed", 2, 0, 0),
        (20, "loaded", 2, 3, 0),
        (25, "idle", 1, 0, 0),
    ]
    expected = [(at(minutes), *run) for minutes, *run in (*runs, (65, "idle", 1, 0, 0))]
    assert to_multiset(warehouse.table(LOAD_RUNS).read()) == to_multiset(expected)
