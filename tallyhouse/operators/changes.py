"""Detect changes between table snapshots and plan merge actions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    format_string,
    greatest,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.operators.joins import adaptive_skew_join


def count_rows_per_side(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences on each side as ``old_rows`` and ``new_rows``.

    Aggregating instead of joining is null-safe and combines duplicates before the shuffle.
    """
    is_new = col("_is_new")
    combined = old.withColumn("_is_new", lit(False))
    combined = combined.unionByName(new.withColumn("_is_new", lit(True)))
    return combined.groupBy(*old.columns).agg(
        count_if(~is_new).alias("old_rows"), count_if(is_new).alias("new_rows")
    )


def count_new_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row with the row counts of ``new`` and of ``new EXCEPT ALL old``.

    Doubles are compared to 12 significant digits to ignore differences caused by summation order.
    """
    double_columns = [name for name, dtype in new.dtypes if dtype == "double"]
    rounded = {name: format_string("%.11e", name) for name in double_columns}
    counts = count_rows_per_side(old.withColumns(rounded), new.withColumns(rounded))
    added_count = greatest(col("new_rows") - col("old_rows"), lit(0))
    return counts.agg(zeroifnull(F.sum("new_rows")), zeroifnull(F.sum(added_count)))


def diff_orders(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Return the order ids that an export adds, changes or removes, with row counts per side."""
    has_id = col("order_id").isNotNull()
    per_order = (
        count_rows_per_side(stored.filter(has_id), exported.filter(has_id))
        .groupBy("order_id")
        .agg(
            F.sum("old_rows").alias("stored_rows"),
            F.sum("new_rows").alias("export_rows"),
            bool_or(col("old_rows") != col("new_rows")).alias("differs"),
        )
    )
    change_type = (
        when(col("stored_rows") == 0, "added")
        .when(col("export_rows") == 0, "removed")
        .otherwise("changed")
    )
    return per_order.filter("differs").select(
        "order_id", change_type.alias("change_type"), "stored_rows", "export_rows"
    )


def plan_merge_actions(
    target: DataFrame, source: DataFrame, key: str, sequence_column: str
) -> DataFrame:
    """Pair the latest source row per key (``winner``) with each distinct target row it replaces.

    Source rows are ordered by ``sequence_column``.
    ``stored_rows`` counts the occurrences of the target row (``held``) and is 0 for a new key.
    ``differs`` is false where the target row equals the source row and occurs exactly once.
    """
    row = struct(*target.columns)
    latest_source = source.groupBy(key).agg(
        max_by(row, sequence_column).alias("winner")
    )
    target_counts = target.groupBy(key, row.alias("held")).agg(
        count("*").alias("stored_rows")
    )
    is_unchanged = (col("stored_rows") == 1) & (col("held") == col("winner"))
    return adaptive_skew_join(latest_source, target_counts, [key], "left").select(
        "winner",
        "held",
        zeroifnull("stored_rows").alias("stored_rows"),
        (~is_unchanged.eqNullSafe(True)).alias("differs"),
    )


def rows_to_upsert(actions: DataFrame) -> DataFrame:
    """Return the source rows from :func:`plan_merge_actions` that would change the target."""
    return actions.filter("differs").select("winner.*").distinct()


def changed_rows(actions: DataFrame) -> DataFrame:
    """Return the rows whose count in the target changes, according to :func:`plan_merge_actions`."""
    unchanged = actions.filter(~col("differs")).select("winner.*")
    removed = actions.filter(col("differs") & (col("stored_rows") > 0)).select("held.*")
    return removed.union(rows_to_upsert(actions).subtract(unchanged))
