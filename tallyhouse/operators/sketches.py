"""Approximate aggregations that use fixed-size, mergeable sketches to avoid large shuffles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    spark_partition_id,
    trunc,
    when,
)

from tallyhouse.functions.text import strip_query_and_fragment
from tallyhouse.operators.web_activity import PAGE_VIEW

# 2^14 HyperLogLog registers: 8 KB per sketch and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

VISITOR_WINDOW_DAYS = (1, 7, 30)

PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error of an approximate percentile is at most 1/accuracy.
PERCENTILE_ACCURACY = 2000

# Tracking 10,000 pages bounds each count's error at 0.022% of total views, so a 0.15% threshold
# includes every page with at least 0.2% of views and none with less than 0.1%.
TRACKED_PAGES = 10_000
TOP_PAGE_SHARE = 0.0015
_MERGE_GROUPS = 256


def period_customers(orders: DataFrame) -> DataFrame:
    """Return order counts and approximate distinct customers per day, week, month and overall.

    Sketches are built once per day and merged for the longer periods.
    """
    order_date = col("order_date")
    daily_sketches = (
        orders.filter(order_date.isNotNull())
        .groupBy(order_date)
        .agg(count("order_id").alias("orders"), _customer_sketch())
    )
    period_starts = {
        "day": order_date,
        "week": trunc(order_date, "week"),
        "month": trunc(order_date, "month"),
        "all": lit(None).cast("date"),
    }
    return (
        daily_sketches.withColumns(period_starts)
        .unpivot(["orders", "sketch"], list(period_starts), "level", "period_start")
        .groupBy("level", "period_start")
        .agg(
            F.sum("orders").alias("total_orders"),
            _merged_estimate(col("sketch")).alias("unique_customers"),
        )
    )


def daily_visitor_sketches(timed_events: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of customer IDs for each day."""
    event_date = col("event_timestamp").cast("date").alias("event_date")
    return timed_events.groupBy(event_date).agg(
        count("*").alias("event_count"), _customer_sketch()
    )


def rolling_visitors(
    daily_sketches: DataFrame, window_days: Sequence[int] = VISITOR_WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct customers over trailing windows ending on each day that has events."""
    age = col("age")
    estimates = [
        _merged_estimate(when(age < days, col("sketch"))).alias(f"visitors_{days}d")
        for days in window_days
    ]
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("event_date", age).alias("event_date"))
        .agg(F.sum(when(age == 0, col("event_count"))).alias("event_count"), *estimates)
        .filter(col("event_count").isNotNull())
    )


def spend_percentiles(lifetime_values: DataFrame) -> DataFrame:
    """Estimate customer spend percentiles per tier and overall (as tier ``all``)."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    tier_stats = (
        lifetime_values.filter(col("total_spent").isNotNull())
        .select(explode(array("clv_tier", lit("all"))).alias("clv_tier"), "total_spent")
        .groupBy("clv_tier")
        .agg(
            count("*").alias("customer_count"),
            percentile_approx("total_spent", quantiles, PERCENTILE_ACCURACY).alias(
                "spends"
            ),
        )
    )
    by_percentile = explode(map_from_arrays(lit(list(PERCENTILES)), "spends"))
    return tier_stats.select(
        "*", by_percentile.alias("percentile", "total_spent")
    ).select("clv_tier", "percentile", "customer_count", "total_spent")


def top_pages(events: DataFrame) -> DataFrame:
    """Return approximate view counts for pages with at least ``TOP_PAGE_SHARE`` of all views.

    Each task keeps a frequent-items sketch, so the long tail of pages is never shuffled. The
    sketches are merged in two stages so that no single task receives all of them.
    """
    url = col("page_url")
    views = events.filter((col("event_type") == PAGE_VIEW) & url.isNotNull())
    max_items = lit(TRACKED_PAGES)
    sketch = col("sketch")
    merged = (
        views.groupBy(
            (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"), "event_type"
        )
        .agg(
            call_function(
                "approx_top_k_accumulate", strip_query_and_fragment(url), max_items
            ).alias("sketch"),
            count("*").alias("views"),
        )
        .groupBy("event_type")
        .agg(
            call_function("approx_top_k_combine", sketch, max_items).alias("sketch"),
            F.sum("views").alias("total_views"),
        )
    )
    pages = inline(call_function("approx_top_k_estimate", sketch, max_items))
    return merged.select(pages.alias("page", "page_views"), "total_views").filter(
        col("page_views") >= TOP_PAGE_SHARE * col("total_views")
    )


def _customer_sketch() -> Column:
    return hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("sketch")


def _merged_estimate(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))
