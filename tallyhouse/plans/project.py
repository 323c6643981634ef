"""Build products from an input folder into a warehouse."""

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import nullcontext
from copy import copy
from dataclasses import replace
from datetime import date, datetime
from functools import cache, partial
from graphlib import TopologicalSorter
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import utc_today
from tallyhouse.plans import products
from tallyhouse.plans.products import PRODUCTS
from tallyhouse.sources import csv_export
from tallyhouse.sources.files import Folder
from tallyhouse.sources.inputs import fingerprint, read_input
from tallyhouse.sources.leases import BuildLease
from tallyhouse.sources.versions import Version
from tallyhouse.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

CONCURRENT_BUILDS = 6

# Key in a log entry's inputs that holds the fingerprint of a source's files.
LOADED_FILES = "files"


class BuildFailed(RuntimeError):
    """Some products failed to build. Their dependents were skipped and all others completed."""

    def __init__(self, failed: dict[str, BaseException], skipped: set[str]):
        super().__init__(f"failed: {sorted(failed)}; skipped: {sorted(skipped)}")
        self.failed = failed
        self.skipped = skipped


class Project:
    """A warehouse's products, scoped to a single job and as-of date (today by default).

    A source that has not been loaded into the warehouse is read in place from the input folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        as_of: date | None = None,
    ):
        self.spark = spark
        self.inputs = Folder(spark, input_dir)
        self.warehouse = Warehouse(spark, output_dir)
        self.as_of = as_of or utc_today()
        # Computed once, before any rows are read, so files that arrive later count as a change.
        self.fingerprint = cache(partial(fingerprint, self.inputs))
        self._products, self._pinned = PRODUCTS, None

    def variant(
        self,
        edits: Mapping[str, Callable[..., DataFrame]] | None = None,
        pinned: Mapping[str, int] | None = None,
    ) -> Self:
        """Return a copy of the project with overridden transforms or pinned product versions."""
        clone, edits = copy(self), edits or {}
        overrides = {
            name: replace(PRODUCTS[name], transform=edits[name]) for name in edits
        }
        clone._products, clone._pinned = self._products | overrides, pinned
        return clone

    def table(self, name: str) -> Table:
        """Return a product's warehouse table."""
        product = PRODUCTS[name]
        return self.warehouse.table(
            product.full_name, product.clustered_by, product.periods
        )

    def lease(self, name: str) -> BuildLease:
        """Return the lease that a job holds while it builds a product."""
        return BuildLease(self.warehouse.folder, PRODUCTS[name].full_name)

    def code_version(self, name: str) -> str:
        """Return the version of a product's own logic."""
        return products.code_version(self._products[name])

    def version(self, name: str) -> Version | None:
        """Return a product's latest log entry, or its pinned entry if versions are pinned."""
        version_log = self.table(name).log
        if self._pinned is None:
            return version_log.latest()
        return version_log.get(self._pinned[name]) if name in self._pinned else None

    def loaded_from(self, source: str) -> str:
        """Return the input file or folder that a source is loaded from."""
        if PRODUCTS[source].resource_type == "csv_file":
            return csv_export.export_name(self.inputs, source)
        return f"{source}.parquet"

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a product."""
        if PRODUCTS[name].is_view:
            return self._compute(name)
        version = self.version(name)
        if version is None and name in products.SOURCES:
            return self._compute(name)
        return self.table(name).read(version)

    def read_all(self, *names: str) -> list[DataFrame]:
        """Return the current rows of several products, in the order given."""
        return [self.read(name) for name in names]

    def row_count(self, name: str) -> int | None:
        """Return a product's row count, from the log if available, or None if it has no table."""
        version = self.version(name)
        if version is None or PRODUCTS[name].is_view:
            return None
        return (
            self.read(name).count() if version.row_count is None else version.row_count
        )

    def expose(self, view: str) -> DataFrame:
        """Register a temp view over the current tables and return its DataFrame."""
        df = self.read(view)
        df.createOrReplaceTempView(view)
        return df

    def attach(self) -> None:
        """Register all built tables and views in this session."""
        for table in self.warehouse.tables():
            table.publish()
        self.repoint_views(products.select(kind="table"))

    def repoint_views(self, changed: Iterable[str]) -> None:
        """Re-register the views over the ``changed`` products so they read the current versions."""
        changed = set(changed)
        for view in set(products.VIEWS) - changed:
            upstreams = products.stored_upstreams(view) | products.views_read(view)
            if upstreams & changed and self.version(view):
                self.expose(view)

    def provenance(self, name: str) -> dict:
        """Return the code version and input states that a build would record now."""
        return {
            "code_version": self.code_version(name),
            "inputs": self._input_states(name),
        }

    def is_stale(self, name: str) -> bool:
        """Return whether a product is missing, or its code or inputs changed since it was built."""
        return _provenance_changed(self.version(name), self.provenance(name))

    def build(
        self, names: Iterable[str], only_stale: bool = False, at: datetime | None = None
    ) -> dict[str, Version]:
        """Build the named products in dependency order and return the new versions.

        Independent products are built concurrently. With ``only_stale``, up-to-date products are
        skipped, which also resumes an interrupted build. ``at`` overrides the logged completion
        time. A product that another job is building fails immediately.
        """
        targets = set(names)
        sorter = TopologicalSorter(
            {
                name: products.with_upstreams([name]) & targets - {name}
                for name in sorted(targets)
            }
        )
        sorter.prepare()
        running, finished, failed = {}, {}, {}
        with ThreadPoolExecutor(CONCURRENT_BUILDS) as pool:
            while (ready := sorter.get_ready()) or running:
                for name in ready:
                    task = inheritable_thread_target(self.spark)(self._build_one)
                    running[pool.submit(task, name, only_stale, at)] = name
                for future in wait(running, return_when=FIRST_COMPLETED).done:
                    name = running.pop(future)
                    if error := future.exception():
                        log.error("Building %s failed: %s", name, error)
                        failed[name] = error
                    else:
                        finished[name] = future.result()
                        sorter.done(name)
        built = {name: version for name, version in finished.items() if version}
        self.repoint_views(built)
        if failed:
            skipped = targets - finished.keys() - failed.keys()
            raise BuildFailed(failed, skipped) from next(iter(failed.values()))
        return built

    def rebuild(self, name: str) -> DataFrame:
        """Build any stale upstream derived tables, then the product itself, and return its rows."""
        upstreams = products.with_upstreams(PRODUCTS[name].upstreams)
        self.build(upstreams.intersection(products.DERIVED_TABLES), only_stale=True)
        self.build([name])
        return self.read(name)

    def _build_one(
        self, name: str, only_stale: bool, at: datetime | None
    ) -> Version | None:
        product = PRODUCTS[name]
        table = self.table(name)
        previous = self.version(name)
        metadata = self.provenance(name)
        if only_stale and not _provenance_changed(previous, metadata):
            # An earlier run may have built the product but stopped before publishing it.
            if product.is_view:
                self.expose(name)
            else:
                table.publish(previous)
            return None
        if at:
            metadata["updated_at"] = at.isoformat()
        with nullcontext() if self.warehouse.is_trial else self.lease(name).held():
            if product.is_view:
                self.expose(name)
                return table.log.add(previous, **metadata)
            if product.resource_type == "csv_file":
                export = csv_export.read_export(self.inputs, name)
                quarantine = self.warehouse.table(f"quarantine.{name}_lines")
                return csv_export.load_export(
                    export, name, table, quarantine, after=previous, **metadata
                )
            return table.replace(self._compute(name), previous, **metadata)

    def _compute(self, name: str) -> DataFrame:
        product = self._products[name]
        if product.transform is None:
            return read_input(self.spark, self.inputs.location, name)
        date_args = [self.as_of] if product.dated else []
        return product.transform(*self.read_all(*product.reads), *date_args)

    def _input_states(self, name: str) -> dict[str, str]:
        """Return the version of each upstream table, or the fingerprint of each input file.

        Intermediate views are tracked by code version. The inputs of upstream tables are also
        included, so the log records lineage back to the sources.
        """
        product = PRODUCTS[name]
        if product.is_view:
            return {}
        if name in products.SOURCES:
            return {LOADED_FILES: self.fingerprint(self.loaded_from(name))}
        indirect = {}
        direct = {"as_of": self.as_of.isoformat()} if product.dated else {}
        direct |= {view: self.code_version(view) for view in products.views_read(name)}
        for upstream in sorted(products.stored_upstreams(name)):
            version = self.version(upstream)
            if version:
                direct[upstream] = str(version.number)
                indirect |= {} if upstream in products.SOURCES else version.inputs
            elif upstream in products.SOURCES:
                direct[upstream] = self.fingerprint(f"{upstream}.parquet")
        return indirect | direct


def _provenance_changed(version: Version | None, provenance: dict) -> bool:
    return version is None or any(
        getattr(version, key) != val for key, val in provenance.items()
    )
