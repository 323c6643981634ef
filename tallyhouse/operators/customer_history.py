"""Customer history as a type 2 slowly changing dimension (SCD2)."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lit, when

from tallyhouse.operators.joins import adaptive_skew_join, union_all
from tallyhouse.operators.staging import CUSTOMER_COLUMNS

_HISTORY_COLUMNS = [*CUSTOMER_COLUMNS, "valid_from", "valid_to", "end_reason"]


def apply_snapshot(
    history: DataFrame | None, customers: DataFrame, snapshot_date: date
) -> DataFrame:
    """Apply a full snapshot of staged ``customers`` and return the updated history.

    A version is a distinct row with a non-null id. Snapshot versions that are not already open are
    inserted. Open versions missing from the snapshot are closed as ``changed`` if their id is still
    present, and as ``removed`` otherwise.

    ``snapshot_date`` must not precede the latest date in the history. A second snapshot for the
    same date replaces the first.
    """
    snapshot = customers.filter(col("customer_id").isNotNull())
    empty_history = snapshot.limit(0).selectExpr(
        "*", "date(NULL)", "date(NULL)", "string(NULL)"
    )
    prior_history = (history or empty_history.toDF(*_HISTORY_COLUMNS)).filter(
        col("valid_from") < snapshot_date
    )
    was_closed = coalesce(col("valid_to") < snapshot_date, lit(False))

    # Comparing in one aggregation is null-safe and combines duplicates before the shuffle.
    compared = (
        union_all([prior_history.filter(~was_closed), snapshot])
        .groupBy(*CUSTOMER_COLUMNS)
        .agg(
            F.min("valid_from").alias("since"),
            bool_or(isnull("valid_from")).alias("stays"),
        )
    )
    snapshot_ids = snapshot.select(
        "customer_id", lit("changed").alias("reason")
    ).distinct()
    should_close = ~col("stays")
    updated_versions = adaptive_skew_join(
        compared, snapshot_ids, ["customer_id"], "left"
    ).select(
        *CUSTOMER_COLUMNS,
        coalesce("since", lit(snapshot_date)),
        when(should_close, lit(snapshot_date)),
        when(should_close, coalesce("reason", lit("removed"))),
    )
    return prior_history.filter(was_closed).union(updated_versions)
