"""Tests that code versions track each product's logic and releases rebuild only as needed."""

import runpy

import pytest

from tallyhouse.functions import scores
from tallyhouse.jobs import releases
from tallyhouse.jobs.year_end import CLOSING_DAY
from tallyhouse.plans import products
from tallyhouse.plans.code_versions import compute_code_version
from tallyhouse.plans.project import BuildFailed, Project
from tallyhouse.sources.leases import BuildInProgress
from tests.support import assert_matches_reference_sql, get_current_versions

MODEL_SOURCE = """
FLOOR = 300

def is_large(amount):
    return amount >= FLOOR

def model(amount):
    return is_large(amount)

def unrelated():
    return 1
"""


@pytest.mark.parametrize(
    ("old", "new", "is_change"),
    [
        (
            "    return amount",
            '    """Text."""\n    # Comment.\n\n    return  amount',
            False,
        ),
        ("model(amount)", "model(amount: int) -> bool", False),
        ("return 1", "return 2", False),
        ("300", "250", True),
        (">=", ">", True),
    ],
)
def test_only_logic_edits_change_code_version(tmp_path, old, new, is_change):
    def compute_version(filename, source):
        (tmp_path / filename).write_text(source)
        return compute_code_version(runpy.run_path(str(tmp_path / filename))["model"])

    assert (
        compute_version("a.py", MODEL_SOURCE)
        != compute_version("b.py", MODEL_SOURCE.replace(old, new))
    ) == is_change


def test_threshold_edit_changes_only_versions_of_products_using_it(monkeypatch):
    def compute_versions():
        uncached_code_version = products.code_version.__wrapped__
        return {
            (name, uncached_code_version(product))
            for name, product in products.PRODUCTS.items()
        }

    versions_before = compute_versions()
    monkeypatch.setattr(scores, "TIERS", ((5, "platinum"),))
    changed_products = {name for name, _ in compute_versions() - versions_before}
    assert changed_products == {"customer_lifetime_value", "customer_scoring_report"}


def test_release_blocked_by_running_build_resumes_idempotently(
    spark, odd_dir, output_dir
):
    job_args = spark, odd_dir, output_dir, CLOSING_DAY
    project = Project(*job_args)
    project.build(products.PRODUCTS.keys() - products.SOURCES)
    with project.lease("order_summary").held(), pytest.raises(BuildFailed) as exc_info:
        releases.code_release_job(*job_args)
    assert isinstance(exc_info.value.failed["order_summary"], BuildInProgress)

    for _ in range(2):
        report_df = releases.code_release_job(*job_args)
        assert_matches_reference_sql(report_df, "code_release_job", odd_dir)
        assert sorted(get_current_versions(spark, output_dir).values())[-6:] == [
            1,
            2,
            2,
            2,
            2,
            2,
        ]
    status_filter = "order_status IN ('completed', 'shipped')"
    completed_count = (
        spark.table("int_customer_scoring").groupBy().sum("completed_orders").first()[0]
    )
    assert (
        completed_count
        == spark.table("int_customer_order_details").filter(status_filter).count()
    )
