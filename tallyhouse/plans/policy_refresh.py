"""Run one tick of the policy-driven refresh. Any scheduler can call it once a minute.

Each tick reads all of its state from the build log, so the next tick resumes after an interruption.
"""

from collections.abc import Iterable
from datetime import datetime, timedelta

from tallyhouse.plans import incremental, products, records
from tallyhouse.plans.products import PRODUCTS
from tallyhouse.plans.project import LOADED_FILES, Project
from tallyhouse.sources.versions import Version, VersionLog


def run_tick(
    project: Project, now: datetime, max_wait: timedelta | None = None
) -> dict[str, str]:
    """Detect new source files and rebuild due products; return the reason for each update.

    A rebuild may trigger downstream policies, so they are re-evaluated until none fires. A product
    is skipped if it was already rebuilt in this tick, is being built, or is up to date. With
    ``max_wait``, a stale table at least that old is rebuilt regardless of its policy.
    """
    reasons = dict.fromkeys(_ingest_sources(project, now), "arrival")
    while stale := _idle_products(project, _stale_products(project) - reasons.keys()):
        updates = _last_updates(project)
        buildable = {
            name for name in stale if products.stored_upstreams(name) <= updates.keys()
        }
        overdue = (
            n for n in buildable if _can_bypass_policy(n, updates.get(n), now, max_wait)
        )
        due = dict.fromkeys(overdue, "stale")
        due |= dict.fromkeys(
            records.get_due_products(project.spark, buildable, updates, now), "policy"
        )
        if not due:
            break
        project.build(due, at=now)
        reasons |= due
    return reasons


def refresh_stored_sources(project: Project, updated_at: datetime) -> list[str]:
    """Reload or merge the stored sources whose files have changed, and return their names."""
    stored = {
        name: version for name in products.SOURCES if (version := project.version(name))
    }
    loaded = [
        name for name, version in stored.items() if LOADED_FILES in version.inputs
    ]
    changed = _load_sources(project, loaded, updated_at)
    if _idle_products(project, stored.keys() - loaded) == {incremental.ORDERS}:
        with project.lease(incremental.ORDERS).held():
            if incremental.merge_new_orders(project, updated_at=updated_at.isoformat()):
                changed.append(incremental.ORDERS)
    return changed


def _ingest_sources(project: Project, now: datetime) -> list[str]:
    """Ingest changed sources and return their names. For those read in place, log the arrival."""
    refreshed = refresh_stored_sources(project, now)
    arrived = []
    to_load = []
    for name in (name for name in products.SOURCES if project.version(name) is None):
        if not project.inputs.exists(f"{name}.parquet"):
            to_load.append(name)
            continue
        arrivals = _arrival_log(project, name)
        latest = arrivals.latest()
        inputs = {LOADED_FILES: project.fingerprint(f"{name}.parquet")}
        if latest is None or latest.inputs != inputs:
            arrivals.add(latest, inputs=inputs, updated_at=now.isoformat())
            arrived.append(name)
    project.repoint_views(arrived)
    return [*refreshed, *arrived, *_load_sources(project, to_load, now)]


def _load_sources(
    project: Project, sources: list[str], updated_at: datetime
) -> list[str]:
    available = [
        name for name in sources if project.inputs.exists(project.loaded_from(name))
    ]
    return list(
        project.build(
            _idle_products(project, available), only_stale=True, at=updated_at
        )
    )


def _idle_products(project: Project, names: Iterable[str]) -> set[str]:
    return {name for name in names if not project.lease(name).is_open()}


def _arrival_log(project: Project, source: str) -> VersionLog:
    return VersionLog(project.warehouse.folder, f"arrivals.{source}")


def _stale_products(project: Project) -> set[str]:
    return {
        name
        for name in PRODUCTS
        if name not in products.SOURCES and project.is_stale(name)
    }


def _last_updates(project: Project) -> dict[str, Version]:
    """Return the latest log entry for each product that has one."""
    return {
        name: entry
        for name in PRODUCTS
        if (entry := project.version(name) or _arrival_log(project, name).latest())
    }


def _can_bypass_policy(
    name: str, latest: Version | None, now: datetime, max_wait: timedelta | None
) -> bool:
    """Return whether a product was never built, has no policy or is at least ``max_wait`` old."""
    return (
        latest is None
        or PRODUCTS[name].resource_type == "script"
        or (
            max_wait is not None
            and now - datetime.fromisoformat(latest.updated_at) >= max_wait
        )
    )
