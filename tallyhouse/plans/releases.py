"""Release edited models: rebuild their downstream products and count the changed rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallyhouse.operators.changes import count_new_rows
from tallyhouse.operators.joins import union_all
from tallyhouse.plans import products
from tallyhouse.plans.code_versions import compute_code_version
from tallyhouse.plans.products import PRODUCTS
from tallyhouse.plans.project import Project
from tallyhouse.sources.versions import VersionLog

_DERIVED_PRODUCTS = [name for name in PRODUCTS if name not in products.SOURCES]


def run_release(
    project: Project, edits: Mapping[str, Callable[..., DataFrame]]
) -> DataFrame:
    """Build with ``edits`` overriding the models' transforms; return one report row per product.

    The baseline versions are logged before the release builds anything, so a resumed or repeated
    run skips completed products and still reports against the same baseline.
    """
    edited = project.variant(edits=edits)
    baseline = project.variant(pinned=_ensure_baseline_versions(project, edited))
    edited.build(_DERIVED_PRODUCTS, only_stale=True)

    rebuilt = {
        name
        for name in _DERIVED_PRODUCTS
        if edited.version(name) != baseline.version(name)
    }

    def build_report_row(name: str) -> DataFrame:
        df = edited.read(name)
        previous = baseline.version(name)
        if rebuilt & products.with_upstreams([name]):
            counts = count_new_rows(baseline.read(name), df)
        else:
            counts = df.agg(count("*"), lit(0).cast("long"))
        code_changed = name in rebuilt and previous.code_version != edited.code_version(
            name
        )
        row = counts.select(lit(name), lit(code_changed), lit(name in rebuilt), "*")
        return row.toDF(
            "product", "code_changed", "rebuilt", "row_count", "changed_rows"
        )

    return union_all(map(build_report_row, PRODUCTS))


def _ensure_baseline_versions(project: Project, edited: Project) -> dict[str, int]:
    """Return the baseline versions. For a new release, refresh with the old code and log them."""
    code_versions = {name: edited.code_version(name) for name in _DERIVED_PRODUCTS}
    log = VersionLog(
        project.warehouse.folder, f"releases.{compute_code_version(code_versions)}"
    )
    baseline = log.latest()
    release_started = any(
        (version := project.version(name)) and version.code_version == code_version
        for name, code_version in code_versions.items()
        if code_version != project.code_version(name)
    )
    if not (baseline and release_started):
        project.build(_DERIVED_PRODUCTS, only_stale=True)
        versions = {
            name: version.number
            for name in PRODUCTS
            if (version := project.version(name))
        }
        baseline = log.add(baseline, figures=versions)
    return baseline.figures
