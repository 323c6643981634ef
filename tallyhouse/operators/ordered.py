"""Skew-resistant window functions that avoid sending a hot key to a single task.

Regular keys use a plain window. Hot keys are range-partitioned into blocks of roughly equal size,
each block is windowed separately, and only boundary values are carried between blocks. In both
functions, ``order_by`` must uniquely order the rows within a key.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    spark_partition_id,
)

from tallyhouse.operators.joins import (
    find_hot_keys,
    null_safe_join,
    materialize_if_nonempty,
    union_all,
)
from tallyhouse.sources.scratch import materialize_measured


def with_lagged_values(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    value_col: str,
    num_lags: int,
    output_col: str,
) -> DataFrame:
    """Add an array of the previous ``num_lags`` values, most recent first and padded with nulls."""

    def lag_array(window: WindowSpec) -> Column:
        return array(
            *(lag(value_col, offset).over(window) for offset in range(1, num_lags + 1))
        )

    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    regular_rows, blocks = _split_hot_keys(df, keys, order_by)
    result_dfs = [regular_rows.withColumn(output_col, lag_array(key_window))]
    if blocks is not None:
        is_head, is_tail = col("_head"), col("_tail")
        flagged_rows = blocks.withColumns(
            {
                "_head": lag("_block", num_lags).over(block_window).isNull(),
                "_tail": lead("_block", num_lags).over(block_window).isNull(),
            }
        )
        # The lagged values of a block's head rows always come from other head or tail rows.
        boundary_rows = flagged_rows.filter(is_head | is_tail)
        result_dfs.append(
            boundary_rows.withColumn(output_col, lag_array(key_window)).filter(is_head)
        )
        result_dfs.append(
            flagged_rows.withColumn(output_col, lag_array(block_window)).filter(
                ~is_head
            )
        )
    return union_all(result_dfs).select(*df.columns, output_col)


def with_preceding_sum(
    df: DataFrame, keys: list[str], order_by: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Add a running sum that excludes the current row, per key or global if ``keys`` is empty."""
    if not keys:
        single_key_df = df.withColumn("_all", lit(0))
        return with_preceding_sum(
            single_key_df, ["_all"], order_by, value_col, output_col
        ).drop("_all")

    def sum_preceding(window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value_col).over(preceding_window), lit(0))

    regular_rows, blocks = _split_hot_keys(df, keys, order_by)
    result_dfs = [
        regular_rows.withColumn(
            output_col, sum_preceding(Window.partitionBy(*keys).orderBy(*order_by))
        )
    ]
    if blocks is not None:
        block_keys = [*keys, "_block"]
        block_totals = blocks.groupBy(*block_keys).agg(
            F.sum(value_col).alias(value_col)
        )
        block_offset = sum_preceding(Window.partitionBy(*keys).orderBy("_block")).alias(
            "_carried"
        )
        # Safe to broadcast: at most one row per hot key plus one per shuffle partition.
        offsets = broadcast(block_totals.select(*block_keys, block_offset))
        local_sums = blocks.withColumn(
            output_col,
            sum_preceding(Window.partitionBy(*block_keys).orderBy(*order_by)),
        )
        joined = null_safe_join(local_sums, offsets, block_keys, "inner")
        result_dfs.append(
            joined.withColumn(output_col, col("_carried") + col(output_col))
        )
    return union_all(result_dfs).select(*df.columns, output_col)


def _split_hot_keys(
    df: DataFrame, keys: list[str], order_by: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split into regular and hot-key rows, giving the latter a ``_block`` id in sort order."""
    hot_keys = materialize_if_nonempty(find_hot_keys(df, keys))
    if hot_keys is None:
        return df, None
    hot_rows = null_safe_join(df, broadcast(hot_keys), keys, "semi").repartitionByRange(
        *keys, *order_by
    )
    # Range boundaries are sampled, so materialize the blocks to keep them stable when reused.
    with_block_ids = hot_rows.withColumn("_block", spark_partition_id())
    blocks, metrics = materialize_measured(with_block_ids, last=F.max("_block"))
    regular_rows = null_safe_join(df, broadcast(hot_keys), keys, "anti")
    return regular_rows, blocks.repartitionById(metrics["last"] + 1, "_block")
