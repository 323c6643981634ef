"""Merge an order export and refresh the marts incrementally.

Each merge records the affected dates and customers under the orders version it creates. A mart's
log entry records the orders version it was built from. The next run can therefore catch up a mart
that missed several merges, or whose refresh was interrupted after the merge.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when

from tallyhouse.operators import (
    changes,
    customers,
    daily_orders,
    lifetime_value,
    staging,
)
from tallyhouse.operators.joins import adaptive_skew_join
from tallyhouse.operators.narrowing import RowFilter, on_dates_of, touched_by, whole
from tallyhouse.plans.products import DERIVED_TABLES, ORDER_VIEWS
from tallyhouse.plans.project import Project
from tallyhouse.sources import csv_export
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import materialize_measured
from tallyhouse.sources.versions import VersionLog
from tallyhouse.sources.warehouse import Table

log = logging.getLogger(__name__)

ORDERS = "raw_orders"

_ORDERS_INPUT_PATH = f"{ORDERS}.parquet"


@dataclass(frozen=True)
class OrderMart:
    """A mart whose rows for one value of ``key`` depend only on the input rows with that value.

    ``compute`` takes the project and a filter that restricts an input to the keys being recomputed.
    ``narrowing`` builds that filter from those keys.
    """

    name: str
    key: str
    compute: Callable[[Project, RowFilter], DataFrame]
    narrowing: Callable[[DataFrame, str], RowFilter]


def _daily_summary(project: Project, narrow: RowFilter) -> DataFrame:
    return daily_orders.order_summary(
        staging.with_size_category(narrow(project.read(ORDERS)))
    )


def _lifetime_values(project: Project, narrow: RowFilter) -> DataFrame:
    patterns = customers.order_patterns(
        *(narrow(project.read(view)) for view in ORDER_VIEWS)
    )
    return lifetime_value.lifetime_value(lifetime_value.score_customers(patterns))


DAILY_SUMMARY = OrderMart("order_summary", "order_date", _daily_summary, on_dates_of)
LIFETIME_VALUES = OrderMart(
    "customer_lifetime_value", "customer_id", _lifetime_values, touched_by
)


def merge_export(project: Project, **metadata) -> dict[str, int]:
    """Upsert the order export into the stored orders, keeping the last line for each order id.

    Returns the counts of ``inserted`` ids, ``replaced`` and ``kept`` stored rows, and quarantined
    lines (``set_aside``). Only ids whose rows actually change are written.
    """
    _bootstrap_orders(project)
    table = project.table(ORDERS)
    fingerprint = project.fingerprint(project.loaded_from(ORDERS))
    export = csv_export.read_export(project.inputs, ORDERS)
    problem = coalesce("problem", when(col("order_id").isNull(), "no order_id"))
    lines = export.withColumn("problem", problem)
    quarantine = project.warehouse.table(f"quarantine.{ORDERS}_lines")
    rejected_count = csv_export.set_aside(lines, ORDERS, quarantine)

    previous = table.log.latest()
    accepted = lines.filter(isnull("problem"))
    actions, counts = materialize_measured(
        changes.plan_merge_actions(
            table.read(previous), accepted, "order_id", "line_id"
        ),
        inserted=count_if(col("stored_rows") == 0),
        replaced=coalesce(F.sum("stored_rows"), lit(0)),
        differing=count_if("differs"),
    )
    metrics = {
        "inserted": counts["inserted"],
        "replaced": counts["replaced"],
        "kept": project.row_count(ORDERS) - counts["replaced"],
        "set_aside": rejected_count,
    }
    if counts["differing"]:
        keys = (
            changes.changed_rows(actions).select("order_date", "customer_id").distinct()
        )
        _touched_keys_table(project).append(
            keys.withColumn("version", lit(previous.number + 1))
        )
        updates = changes.rows_to_upsert(actions)
        table.upsert(updates, ["order_id"], after=previous, figures=metrics, **metadata)
    else:
        # An earlier run may have merged this export but stopped before publishing the result.
        table.publish(previous)
    project.repoint_views([ORDERS])
    _record_ingestion(project, export=fingerprint)
    log.info("Merged the order export: %s", metrics)
    return metrics


def merge_new_orders(project: Project, **metadata) -> bool:
    """Ingest new data into the incrementally maintained orders table; return whether it changed.

    A changed export is merged. If the table was bootstrapped from the Parquet input, later
    deliveries insert orders with a new or null id. Only an export can update an existing id.
    """
    table = project.table(ORDERS)
    previous = project.version(ORDERS)
    ingested = _last_ingested_fingerprints(project)
    fingerprint = project.fingerprint(_ORDERS_INPUT_PATH)
    export = project.loaded_from(ORDERS)
    if (
        project.inputs.exists(_ORDERS_INPUT_PATH)
        and ingested.get("delivered", fingerprint) != fingerprint
    ):
        orders = read_input(project.spark, project.inputs.location, ORDERS)
        new_orders = adaptive_skew_join(
            orders, table.read(previous).select("order_id"), ["order_id"], "anti"
        )
        table.upsert(new_orders, ["order_id"], after=previous, **metadata)
        project.repoint_views([ORDERS])
        _record_ingestion(project, delivered=fingerprint)
    if project.inputs.exists(export) and ingested.get("export") != project.fingerprint(
        export
    ):
        merge_export(project, **metadata)
    return project.version(ORDERS) != previous


def ensure_baseline(project: Project, mart: OrderMart) -> None:
    """Fully rebuild the mart unless it can be refreshed incrementally."""
    _bootstrap_orders(project)
    if not _can_refresh_incrementally(project, mart):
        project.table(mart.name).replace(
            mart.compute(project, whole), **_provenance(project, mart)
        )


def catch_up(project: Project, mart: OrderMart) -> DataFrame:
    """Recompute the keys affected by merges since the mart was last written; return those keys."""
    table = project.table(mart.name)
    metadata = _provenance(project, mart)
    previous = table.log.latest()
    applied = int(previous.inputs[ORDERS])
    current = int(metadata["inputs"][ORDERS])
    if applied == current:
        table.publish(previous)
        return table.read(previous).select(mart.key).limit(0)
    pending = (
        _touched_keys_table(project)
        .read()
        .filter(col("version").between(applied + 1, current))
    )
    keys, counts = materialize_measured(pending.select(mart.key).distinct())
    updates = mart.compute(project, mart.narrowing(keys, mart.key))
    metrics = {"keys_redone": counts["row_count"]}
    table.upsert(
        updates, [mart.key], cleared=keys, after=previous, figures=metrics, **metadata
    )
    return keys


def _can_refresh_incrementally(project: Project, mart: OrderMart) -> bool:
    """Return whether order merges are the only code or input changes since the last build."""
    previous = project.version(mart.name)
    current = _provenance(project, mart)
    if previous is None or previous.code_version != current["code_version"]:
        return False
    # The mart is recomputed from the sources, so ignore the as-of date and intermediate tables.
    other_inputs = current["inputs"].keys() - {ORDERS, "as_of", *DERIVED_TABLES}
    if any(
        previous.inputs.get(name) != current["inputs"][name] for name in other_inputs
    ):
        return False
    # Orders read in place are tracked by fingerprint rather than by version number.
    applied = previous.inputs.get(ORDERS, "")
    orders_log = project.table(ORDERS).log
    return applied.isdigit() and all(
        "inserted" in orders_log.get(number + 1).figures
        for number in range(int(applied), int(current["inputs"][ORDERS]))
    )


def _bootstrap_orders(project: Project) -> None:
    """Copy the orders to the warehouse before the first merge, as the input folder is read-only."""
    if project.version(ORDERS) is None:
        _record_ingestion(project, delivered=project.fingerprint(_ORDERS_INPUT_PATH))
        project.table(ORDERS).replace(project.read(ORDERS))


def _touched_keys_table(project: Project) -> Table:
    return project.warehouse.table("merge_state.touched_keys")


def _ingestion_log(project: Project) -> VersionLog:
    return VersionLog(project.warehouse.folder, "merge_state.intake")


def _last_ingested_fingerprints(project: Project) -> dict[str, str]:
    """Return the fingerprints of the last ingested ``export`` and ``delivered`` files."""
    latest = _ingestion_log(project).latest()
    return latest.inputs if latest else {}


def _record_ingestion(project: Project, **fingerprints: str) -> None:
    ingestion_log = _ingestion_log(project)
    ingested = _last_ingested_fingerprints(project)
    if ingested | fingerprints != ingested:
        ingestion_log.add(ingestion_log.latest(), inputs=ingested | fingerprints)


def _provenance(project: Project, mart: OrderMart) -> dict:
    metadata = project.provenance(mart.name)
    metadata["inputs"][ORDERS] = str(project.version(ORDERS).number)
    return metadata
