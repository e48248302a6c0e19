"""Lease-based mutual exclusion for processes that share only a file system.

A job writes a lease marker to its own folder and then checks for other markers. If two jobs race, at least one
sees the other, so at most one proceeds and no atomic create is needed. Leases expire unless renewed, so a crashed
job blocks others only briefly. Clock skew between machines must be well below the lease duration.
"""

import logging
import random
import threading
import time
from datetime import timedelta
from typing import Self

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from strongroom.sources.files import Folder, TemporaryFolder

log = logging.getLogger(__name__)

LEASE_DURATION = timedelta(minutes=2)

_MAX_TIE_BREAK_ATTEMPTS = 5


class LeaseHeldError(RuntimeError):
    """Another active job holds the lease."""


class LeaseLostError(RuntimeError):
    """The lease expired before it was renewed, so another job may have acquired it."""


class Lease:
    """A lease held within a `with` block. `patience` is how long to wait for another lease's release or expiry."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        duration: timedelta = LEASE_DURATION,
        patience: timedelta = timedelta(),
    ):
        self._spark = spark
        self._leases = Folder(spark, path)
        self._seconds = duration.total_seconds()
        self._patience = patience.total_seconds()
        self._own: TemporaryFolder | None = None
        self._until = 0.0

    def acquire(self) -> None:
        """Acquire the lease for a single lease duration, without automatic renewal."""
        deadline = time.monotonic() + self._patience
        conflict_count = 0
        while True:
            if not self._holders():
                self._own = TemporaryFolder(self._spark, self._leases.path, "run")
                self._extend()
                if len(self._holders()) <= 1:
                    return
                self._own.remove()
                conflict_count += 1
                is_blocked = conflict_count > _MAX_TIE_BREAK_ATTEMPTS
            else:
                is_blocked = True
            if is_blocked and time.monotonic() >= deadline:
                raise LeaseHeldError(f"Another run holds {self._leases.path}")
            time.sleep(random.uniform(0.05, 0.5))

    def check(self) -> None:
        if time.time() >= self._until:
            raise LeaseLostError(f"The lease on {self._leases.path} has lapsed")

    def __enter__(self) -> Self:
        self.acquire()
        self._released = threading.Event()
        self._renewer = threading.Thread(target=self._keep_alive, daemon=True)
        self._renewer.start()
        return self

    def __exit__(self, *_: object) -> None:
        self._released.set()
        self._renewer.join()
        self._until = 0.0
        self._own.remove()

    def _holders(self) -> set[str]:
        markers = (name.split("/until-") for name in self._leases.find("run-*/until-*"))
        return {
            holder for holder, expires_at in markers if float(expires_at) > time.time()
        }

    def _extend(self) -> None:
        expires_at = time.time() + self._seconds
        self._own.write_once(f"until-{expires_at}")
        self._until = expires_at

    def _keep_alive(self) -> None:
        while not self._released.wait(self._seconds / 4) and time.time() < self._until:
            try:
                self._extend()
            except Py4JError:
                log.exception("Couldn't renew the lease on %s", self._leases.path)
