"""Product engagement, order attribution and cart abandonment derived from web events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    struct,
    unix_date,
    when,
)

from tallyhouse.functions.columns import prevent_filter_pushdown
from tallyhouse.functions.text import page_product
from tallyhouse.functions.times import (
    minute_number,
    minute_interval,
    floor_to_tick_minute,
)
from tallyhouse.operators.joins import null_safe_join, adaptive_skew_join, union_all
from tallyhouse.operators.web_activity import ADD_TO_CART, PAGE_VIEW
from tallyhouse.sources.scratch import materialize

ATTRIBUTION_DAYS = 7
CHECKOUT_MINUTES = 60


def product_events(events: DataFrame) -> DataFrame:
    """Return page views and cart additions on product pages, with ``product_id`` added."""
    views_and_additions = events.filter(col("event_type").isin(PAGE_VIEW, ADD_TO_CART))
    parsed_events = views_and_additions.withColumn(
        "product_id", prevent_filter_pushdown(page_product(col("page_url")))
    )
    return parsed_events.filter(col("product_id").isNotNull())


def product_interest(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return views, cart additions, visitors and category rank for each catalog product.

    Ranks are computed over each category's distinct add-to-cart counts to keep the window small.
    """
    event_type = col("event_type")
    metrics = {
        "page_views": count_if(event_type == PAGE_VIEW),
        "add_to_carts": count_if(event_type == ADD_TO_CART),
        "visitors": count_distinct("customer_id"),
    }
    engagement = product_events(events).groupBy("product_id")
    engagement = engagement.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    product_stats = products.filter(col("product_id").isNotNull()).select(
        "product_id", "category"
    )
    product_stats = (
        product_stats.distinct()
        .join(engagement, "product_id", "left")
        .fillna(0, list(metrics))
    )
    product_stats = materialize(product_stats)

    rank_keys = ["category", "add_to_carts"]
    running_count = F.sum("count").over(
        Window.partitionBy("category").orderBy(desc("add_to_carts"))
    )
    rank = (running_count - col("count") + 1).alias("category_rank")
    ranks = product_stats.groupBy(*rank_keys).count().select(*rank_keys, rank)
    return null_safe_join(product_stats, ranks, rank_keys, "inner")


def last_touch_attribution(orders: DataFrame, timed_views: DataFrame) -> DataFrame:
    """Attribute each order to the customer's last page view that day or in the prior seven days.

    Both inputs are aggregated to one row per customer and day before the window sort.
    """
    join_keys = ["customer_id", "order_date"]
    views = timed_views.filter(col("page_url").isNotNull()).select(
        "customer_id",
        col("event_timestamp").cast("date").alias("order_date"),
        struct(col("event_timestamp").alias("viewed_at"), "page_url").alias("view"),
    )
    daily_activity = (
        union_all([views, orders.select(*join_keys).dropna()])
        .groupBy(*join_keys)
        .agg(
            F.max("view").alias("view"), bool_or(col("view").isNull()).alias("ordered")
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy(unix_date("order_date"))
    latest_view = F.max("view").over(customer_window.rangeBetween(-ATTRIBUTION_DAYS, 0))
    last_touches = (
        daily_activity.withColumn("view", latest_view)
        .filter("ordered")
        .select(*join_keys, "view.*")
    )
    return adaptive_skew_join(
        orders.drop("order_status"), last_touches, join_keys, "left"
    ).select("order_id", *join_keys, "order_amount", "viewed_at", "page_url")


def abandoned_cart_additions(additions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return cart additions not followed by a purchase from the same customer within an hour.

    ``additions`` must have ``added_at`` and ``purchases`` must have ``purchased_at``. Only two
    purchases need checking: the last in the addition's hourly bucket and the first in the next.
    Each addition therefore joins to at most one row, avoiding the fan-out of a range join.
    """
    purchased_at = col("purchased_at")
    added_at = col("added_at")
    purchase_hour = floor_to_tick_minute(minute_number(purchased_at), CHECKOUT_MINUTES)
    hour = col("hour")
    purchase_bounds = (
        purchases.withColumn(
            "hour", explode(array(purchase_hour, purchase_hour - CHECKOUT_MINUTES))
        )
        .groupBy("customer_id", "hour")
        .agg(
            F.max(when(hour == purchase_hour, purchased_at)).alias("last_in_hour"),
            F.min(when(hour < purchase_hour, purchased_at)).alias("first_after_hour"),
        )
    )
    is_converted = (col("last_in_hour") >= added_at) | (
        col("first_after_hour") - added_at <= minute_interval(CHECKOUT_MINUTES)
    )
    bucketed_additions = additions.withColumn(
        "hour", floor_to_tick_minute(minute_number(added_at), CHECKOUT_MINUTES)
    )
    joined = adaptive_skew_join(
        bucketed_additions, purchase_bounds, ["customer_id", "hour"], "left"
    )
    return joined.filter(~is_converted.eqNullSafe(True)).select(*additions.columns)
