"""Tests that skew handling preserves results and distributes hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lag, spark_partition_id

from tallyhouse.operators import joins
from tallyhouse.operators.ordered import with_lagged_values, with_preceding_sum
from tests.support import (
    SKEW_JOIN_SETTINGS,
    assert_rows,
    get_physical_plan,
    create_session,
)

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def session(spark):
    return create_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


@pytest.fixture(scope="module")
def skewed(session):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 200 END AS key"
    return session.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id", key_expr, "hash(id) % 9 AS value"
    )


def get_max_partition_fraction(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_and_adaptive_joins_match_plain_join(session, skewed, how):
    right_df = session.range(300).selectExpr(
        "int(nullif(id % 150, 5)) AS key", "id AS other"
    )
    expected_df = skewed.join(right_df, "key", how)
    salted_df = joins.salted_join(
        joins.find_hot_keys(skewed, ["key"]), skewed, right_df, ["key"], "id", how
    )
    assert "_salt" in get_physical_plan(salted_df)
    for joined_df in (
        salted_df,
        joins.adaptive_skew_join(skewed, right_df, ["key"], how),
    ):
        assert joined_df.columns == expected_df.columns
        assert_rows(joined_df, expected_df.collect())


def test_key_is_hot_when_it_exceeds_average_partition_size(skewed):
    assert_rows(joins.find_hot_keys(skewed, ["key"]), [(0, 43), (None, 43)])
    assert joins.materialize_if_nonempty(joins.find_hot_keys(skewed, ["id"])) is None


def test_salted_join_distributes_hot_key(session, skewed):
    hot_keys_df = joins.find_hot_keys(skewed, ["key"])
    right_df = session.range(200).toDF("key")
    assert get_max_partition_fraction(skewed.join(right_df, "key", "left")) > 1 / 3
    assert (
        get_max_partition_fraction(
            joins.salted_join(hot_keys_df, skewed, right_df, ["key"], "id", "left")
        )
        < 1 / 4
    )


@pytest.mark.parametrize(
    "value", ["hash(id)", "7"], ids=["distinct rows", "exact copies"]
)
def test_hot_key_is_split_in_chained_joins_to_aggregates(spark, value):
    settings = {**SKEW_JOIN_SETTINGS, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    session = create_session(spark, settings)
    key_expr = "if(id % 4 = 0, id % 9, 0) AS key"
    df = session.range(300_000, numPartitions=32).selectExpr(
        key_expr, f"{value} AS value"
    )
    key_counts_df = df.groupBy("key").count()
    first_join_df = joins.adaptive_skew_join(df, key_counts_df, ["key"], "left")
    second_join_df = joins.adaptive_skew_join(
        first_join_df, key_counts_df.toDF("key", "again"), ["key"]
    )
    assert get_max_partition_fraction(df.join(key_counts_df, "key")) > 3 / 4
    assert get_max_partition_fraction(second_join_df) < 1 / 4
    second_join_df.toArrow()
    assert (
        get_physical_plan(second_join_df)
        .split("== Initial Plan ==")[0]
        .count("skew=true")
        == 2
    )


@pytest.mark.parametrize(
    "rows", [NUM_ROWS, 66], ids=["long blocks", "blocks shorter than the depth"]
)
def test_lagged_values_match_plain_window(skewed, rows):
    input_df = skewed.filter(col("id") < rows)
    window = Window.partitionBy("key").orderBy("id")
    expected_lags = array(
        *(lag("value", offset).over(window) for offset in range(1, 8))
    )
    actual_df = with_lagged_values(input_df, ["key"], ["id"], "value", 7, "before")
    assert "_block" in get_physical_plan(actual_df)
    assert_rows(actual_df, input_df.withColumn("before", expected_lags).collect())


@pytest.mark.parametrize("keys", [["key"], []])
def test_preceding_sum_matches_plain_window_and_avoids_skew(skewed, keys):
    running_total = F.sum("value").over(Window.partitionBy(*keys).orderBy("id"))
    actual_df = with_preceding_sum(skewed, keys, ["id"], "value", "before")
    assert_rows(
        actual_df, skewed.withColumn("before", running_total - col("value")).collect()
    )
    assert (
        get_max_partition_fraction(actual_df.filter(F.abs("before") < 10 * NUM_ROWS))
        < 1 / 4
    )
