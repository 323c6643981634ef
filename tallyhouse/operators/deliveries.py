"""Reconcile each source's delivered rows with its delivery notices."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, when, zeroifnull

from tallyhouse.operators.joins import union_all


def audit_deliveries(
    notices: DataFrame, source_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return audit counts for each source and ``arrived_at`` that has a notice or delivered rows.

    ``source_dfs`` maps each source to its rows, with ``arrived_at``, and must include
    ``raw_customers``. ``resent_rows`` counts duplicates of rows from an earlier delivery, and
    ``early_rows`` counts rows that arrived before their customer's first record. Source names in
    notices are case-insensitive, and notices are not deduplicated.
    """
    arrived_at = col("arrived_at")
    occurrences = col("count")
    customer_first_seen = (
        source_dfs["raw_customers"]
        .groupBy("customer_id")
        .agg(F.min(arrived_at).alias("debut"))
    )

    def count_by_customer(source: str, df: DataFrame) -> DataFrame:
        """Pre-aggregate so the window sees a row, and the join a customer, once per delivery."""
        first_arrived_at = F.min(arrived_at).over(
            Window.partitionBy(df.drop(arrived_at).columns)
        )
        resent_count = when(arrived_at > first_arrived_at, occurrences)
        return (
            df.groupBy(df.columns)
            .count()
            .withColumn("resent", resent_count)
            .groupBy(lit(source).alias("source"), arrived_at, "customer_id")
            .agg(
                F.sum(occurrences).alias("row_count"),
                F.sum("resent").alias("resent_rows"),
            )
        )

    row_counts = (
        union_all(count_by_customer(source, df) for source, df in source_dfs.items())
        .join(customer_first_seen, "customer_id", "left")
        .withColumn("early_rows", when(arrived_at < col("debut"), col("row_count")))
    )
    notice_counts = notices.select(
        lower("source").alias("source"), arrived_at, lit(1).alias("notices")
    )
    metric_cols = ("notices", "row_count", "resent_rows", "early_rows")
    deliveries = union_all([notice_counts, row_counts]).groupBy("source", arrived_at)
    return deliveries.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in metric_cols)
    )
