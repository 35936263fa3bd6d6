"""Lease-based exclusive write lock for a table on shared storage, across threads and applications."""

import logging
import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from tickloom.filesystem import SharedPath

log = logging.getLogger(__name__)

# The holder treats its lease as expired after this fraction, leaving time to stop before another writer can start.
_LEASE_VALIDITY_FRACTION = 0.8
_RENEWALS_PER_LEASE = 10


class LeaseLost(RuntimeError):
    """The lease was not renewed in time, so another writer may hold the lock. The job is safe to retry."""


class Lease:
    """A renewable lease on the lock. Once expired, it cannot be renewed."""

    def __init__(self, lock_file: SharedPath, seconds: float):
        self._ticket = lock_file
        self._seconds = seconds
        self._renewed_at = time.monotonic()
        lock_file.touch()

    def _is_valid(self) -> bool:
        return (
            time.monotonic() - self._renewed_at
            < _LEASE_VALIDITY_FRACTION * self._seconds
        )

    def check(self) -> None:
        """Raise `LeaseLost` if the lease has expired. Call this immediately before committing a change."""
        if not self._is_valid():
            raise LeaseLost(
                f"the ticket {self._ticket.location} was not renewed in time"
            )

    def _renew(self) -> None:
        started_at = time.monotonic()
        try:
            self._ticket.touch()
        except (OSError, Py4JError):
            log.warning(
                "renewing the ticket %s failed and will be tried again",
                self._ticket.location,
            )
        else:
            if self._is_valid():
                self._renewed_at = started_at

    @contextmanager
    def kept_alive(self) -> Iterator[None]:
        """Renew the lease while the block runs. If it expires, cancel the block's Spark jobs and raise `LeaseLost`."""
        sc = self._ticket.spark.sparkContext
        job_tag = uuid.uuid4().hex
        stop_event = threading.Event()

        def run_heartbeat() -> None:
            while not stop_event.wait(self._seconds / _RENEWALS_PER_LEASE):
                if self._is_valid():
                    self._renew()
                else:
                    sc.cancelJobsWithTag(job_tag)

        heartbeat_thread = threading.Thread(target=run_heartbeat, daemon=True)
        sc.addJobTag(job_tag)
        heartbeat_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat_thread.join()
            sc.removeJobTag(job_tag)
            self.check()


@contextmanager
def writer_lock(
    spark: SparkSession,
    folder: str,
    lease_seconds: float = 300,
    timeout_seconds: float = 6 * 3600,
) -> Iterator[Lease]:
    """Acquire the lock in `folder` and hold it for the duration of the block.

    A writer creates a lock file and then lists the directory. If no other lock file is active, it holds the lock;
    otherwise it deletes its file and retries with backoff. This requires consistent listings but no atomic create or
    rename, so it works on object stores. The holder renews its lock file periodically, and a crashed writer's file
    expires after `lease_seconds`.
    """
    lock_dir = SharedPath(spark, folder)
    deadline = time.monotonic() + timeout_seconds
    backoff_seconds = 0.1
    while True:
        with lock_dir.temporary_child() as lock_file:
            lease = Lease(lock_file, lease_seconds)
            if _count_active_tickets(lock_dir, lease_seconds) == 1:
                with lease.kept_alive():
                    yield lease
                return
        if time.monotonic() > deadline:
            raise TimeoutError(f"another writer still holds the lock in {folder}")
        time.sleep(random.uniform(0, backoff_seconds))
        backoff_seconds = min(2 * backoff_seconds, 5)


def _count_active_tickets(lock_dir: SharedPath, lease_seconds: float) -> int:
    """Count unexpired lock files. Age is relative to the newest file, so only the file system's clock matters."""
    mtimes = lock_dir.children().values()
    return sum(mtime > max(mtimes) - lease_seconds for mtime in mtimes)
