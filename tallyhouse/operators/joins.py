"""Join helpers for skewed data.

Most operators avoid hot keys by aggregating before they join. These helpers are for joins that
must keep every row. None relies on size estimates, so a join has the same plan at any data size.
"""

from collections.abc import Iterable
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    nvl,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.sources.scratch import materialize_measured

# Salt buckets hash to arbitrary partitions, so keep them smaller than an average partition.
_SALT_BUCKETS_PER_PARTITION = 16
# Grouping and sorting this many narrow rows uses 100 to 200 MB per task.
ROWS_PER_TASK = 500_000


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def adaptive_skew_join(
    df: DataFrame, other: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Run ``df.join(other, keys, how)`` so that adaptive query execution (AQE) can split hot keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle, which is not
    the case after an aggregation or join on the same key. Also joining on a hash of the key, with
    a seed that varies along a chain of joins, forces a new shuffle on both sides. No counts are
    needed, and predicate pushdown and column pruning work as usual. Right and full joins are not
    supported.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    seed = lit(" ".join([how, *df.columns, *other.columns]))
    conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    conditions.append(
        _seeded_hash(seed, keys) == _seeded_hash(seed, key_aliases.values())
    )
    joined = df.join(other.withColumnsRenamed(key_aliases), conditions, how)
    return joined.select(*keys, *joined.drop(*keys, *key_aliases.values()).columns)


def find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return keys larger than an average shuffle partition, with salt bucket count ``_pieces``."""
    return find_hot_keys_from_counts(
        df.groupBy(*keys).agg(count("*").alias("_size")), keys, "_size"
    )


def find_hot_keys_from_counts(
    sizes: DataFrame, keys: list[str], size: str
) -> DataFrame:
    """Like :func:`find_hot_keys`, but use precomputed per-key counts from the ``size`` column.

    There are always fewer hot keys than shuffle partitions, so the result is safe to broadcast.
    """
    num_buckets = salt_bucket_count(
        sizes.sparkSession, col(size), sizes.agg(F.sum(size)).scalar()
    )
    return sizes.select(*keys, num_buckets.alias("_pieces")).dropna(subset="_pieces")


def salt_bucket_count(spark: SparkSession, size: Column, total: Column | int) -> Column:
    """Return the salt bucket count for a key with ``size`` of ``total`` rows; null if not hot."""
    skew_ratio = try_divide(size.cast("double") * shuffle_partitions(spark), lit(total))
    return when(skew_ratio > 1, F.ceil(skew_ratio * _SALT_BUCKETS_PER_PARTITION))


def materialize_if_nonempty(hot_keys: DataFrame) -> DataFrame | None:
    """Eagerly materialize ``hot_keys`` for reuse, returning None if there are none."""
    hot_keys, metrics = materialize_measured(hot_keys)
    return hot_keys if metrics["row_count"] else None


def salted_join(
    hot_keys: DataFrame | None,
    df: DataFrame,
    other: DataFrame,
    keys: list[str],
    deal_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting ``hot_keys``.

    The choice of hot keys does not affect the result. A hot key's rows in ``df`` are assigned to
    salt buckets by hashing the ``deal_by`` column, and its rows in ``other`` are replicated to each
    bucket. Unlike AQE, which detects skew from a join's input bytes, this also handles skew caused
    by join fan-out.
    """
    salted, replicated, salt_cols = with_salt(hot_keys, df, other, keys, deal_by)
    return salted.join(replicated, keys + salt_cols, how).drop(*salt_cols)


def with_salt(
    hot_keys: DataFrame | None,
    df: DataFrame,
    other: DataFrame,
    keys: list[str],
    deal_by: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a :func:`salted_join` and the salt columns to add to the join keys."""
    if hot_keys is None:
        return df, other, []
    salt_col = f"_salt_{deal_by}"
    num_buckets = nvl("_pieces", lit(1))
    salted, replicated = (
        null_safe_join(side, broadcast(hot_keys), keys, "left") for side in (df, other)
    )
    salted = salted.withColumn(salt_col, pmod(xxhash64(deal_by), num_buckets))
    replicated = replicated.withColumn(
        salt_col, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.drop("_pieces"), replicated.drop("_pieces"), [salt_col]


def null_safe_join(
    df: DataFrame, other: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``df``.

    Unless ``other`` is broadcast, both sides are reshuffled, which allows AQE to split a
    hot key.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` with a null-safe semi join on all columns of ``keys``."""
    return null_safe_join(df, keys, keys.columns, "semi")


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, with an explicit partition count to prevent AQE coalescing."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Like :func:`repartition_for_fanout`, but add partitions if ``row_count`` would overload tasks.

    Spark sizes tasks by compressed bytes, whereas aggregation memory scales with row count. The
    count only sets the number of partitions, so an upper bound is sufficient.
    """
    min_partitions = ceil(row_count / ROWS_PER_TASK)
    return df.repartition(
        max(min_partitions, shuffle_partitions(df.sparkSession)), *keys
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _seeded_hash(seed: Column, keys: Iterable[str]) -> Column:
    """Hash keys as strings, so equal integers of different widths get the same hash."""
    return F.hash(F.hash(seed), *(col(key).cast("string") for key in keys))
