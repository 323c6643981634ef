"""Leases that prevent concurrent jobs from starting a build of the same table."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta
from threading import Event, Thread

from tallyhouse.functions.times import utc_now
from tallyhouse.sources.files import Folder
from tallyhouse.sources.versions import Version, VersionLog

# Lease TTL. A running build renews its lease three times per TTL; a crashed build's lease expires.
LEASE = timedelta(minutes=3)

_OPEN = {"open": 1}


class BuildInProgress(RuntimeError):
    """Another job is building the table."""


class BuildLease:
    """An exclusive lease on building a table, stored in a separate log next to its version log."""

    def __init__(self, warehouse: Folder, name: str):
        self._name = name
        self._log = VersionLog(warehouse, name, "builds")

    def is_open(self) -> bool:
        """Return whether any job currently holds the lease."""
        return _is_lease_active(self._log.latest())

    @contextmanager
    def held(self) -> Iterator[None]:
        """Hold the lease within the block; raise :class:`BuildInProgress` if it is already held."""
        latest_entry = self._log.latest()
        stop_event = Event()
        if _is_lease_active(latest_entry):
            raise BuildInProgress(self._name)
        try:
            lease_entry = self._log.add(latest_entry, figures=_OPEN)
        except FileExistsError:
            raise BuildInProgress(self._name) from None
        heartbeat = Thread(
            target=self._renew_until, args=(lease_entry, stop_event), daemon=True
        )
        heartbeat.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat.join()

    def _renew_until(self, entry: Version, stop_event: Event) -> None:
        """Renew the lease until ``stop_event`` is set, then release it.

        If the lease expires and another job acquires it, the table commit resolves the conflict.
        """
        with suppress(FileExistsError):
            while not stop_event.wait(LEASE.total_seconds() / 3):
                entry = self._log.add(entry, figures=_OPEN)
            self._log.add(entry)


def _is_lease_active(entry: Version | None) -> bool:
    if entry is None or entry.figures != _OPEN:
        return False
    return utc_now() - datetime.fromisoformat(entry.updated_at) < LEASE
