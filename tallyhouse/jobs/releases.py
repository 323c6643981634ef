"""Deploy model changes to a warehouse built with an earlier code version."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import customers, staging
from tallyhouse.plans.project import Project
from tallyhouse.plans.releases import run_release

# Count shipped orders as completed and set the large order threshold to 250.
NEXT_RELEASE = {
    "int_order_patterns": partial(
        customers.order_patterns, completed_as=("completed", "shipped")
    ),
    "stg_orders_enriched": partial(
        staging.enrich_orders, sizes=((250, "large"), (100, "medium"))
    ),
}


def code_release_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Deploy the changes in ``NEXT_RELEASE`` and rebuild only the affected data products.

    Returns, for each product, whether its own code changed, whether it was rebuilt, and its total
    and new row counts. Rerunning resumes an interrupted release and rebuilds nothing once complete.
    """
    return run_release(Project(spark, input_dir, output_dir, as_of), NEXT_RELEASE)
