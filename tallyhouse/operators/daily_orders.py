"""Daily order metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tallyhouse.functions import money
from tallyhouse.operators.joins import union_all

# Order statuses and size categories that get their own count column.
COUNTED_STATUSES = ("completed", "pending", "shipped")
COUNTED_SIZES = ("large", "medium", "small")

SHORT_WINDOW_DAYS = 7
LONG_WINDOW_DAYS = 28


def daily_aggregates() -> list[Column]:
    """Return the daily summary's aggregate expressions, excluding the distinct customer count."""
    counted_values = {
        "order_status": COUNTED_STATUSES,
        "order_size_category": COUNTED_SIZES,
    }
    return [
        count("order_id").alias("total_orders"),
        money.total("order_amount").alias("daily_revenue"),
        money.mean(money.total("order_amount"), count("order_amount")).alias(
            "avg_order_value"
        ),
        *(
            count_if(col(column) == value).alias(f"{value}_orders")
            for column, values in counted_values.items()
            for value in values
        ),
    ]


def order_summary(enriched_orders: DataFrame) -> DataFrame:
    """Aggregate distinct customers, revenue and counts by status and size per order date.

    Spark aggregates by date and customer first, so a high-volume date is spread across all tasks.
    """
    unique_customers = count_distinct("customer_id").alias("unique_customers")
    return enriched_orders.groupBy("order_date").agg(
        unique_customers, *daily_aggregates()
    )


def summary_with_priced_orders(enriched_orders: DataFrame) -> DataFrame:
    """Return :func:`order_summary` plus the non-null amount count, for incremental averages."""
    unique_customers = count_distinct("customer_id").alias("unique_customers")
    priced_orders = count("order_amount").alias("priced_orders")
    return enriched_orders.groupBy("order_date").agg(
        unique_customers, *daily_aggregates(), priced_orders
    )


def add_to_summary(
    summary: DataFrame, orders: DataFrame, new_customers: DataFrame
) -> DataFrame:
    """Incrementally update a :func:`summary_with_priced_orders` result with new ``orders``.

    ``new_customers`` has one row, with ``order_date``, per customer not yet counted on that date.
    """
    order_deltas = summary_with_priced_orders(orders).drop("unique_customers")
    customer_deltas = new_customers.select(
        "order_date", lit(1).alias("unique_customers")
    )
    metrics = {
        name: zeroifnull(F.sum(name)) for name in summary.drop("order_date").columns
    }
    revenue = F.sum("daily_revenue").cast(money.TOTAL_TYPE)
    metrics["daily_revenue"] = revenue
    metrics["avg_order_value"] = money.mean(revenue, metrics["priced_orders"])
    by_date = union_all([summary, order_deltas, customer_deltas]).groupBy("order_date")
    return by_date.agg(*(metric.alias(name) for name, metric in metrics.items()))


def rolling_order_summary(orders: DataFrame) -> DataFrame:
    """Compute trailing 7 and 28-day revenue, orders and exact distinct customers per order date.

    A customer is counted once per window, by their latest order date in it: each order date counts
    until their next one. Rows are aggregated by that gap before being exploded across windows, so
    the explode reads at most 28 rows per date rather than individual orders or customers.
    """
    customer_days = (
        orders.filter(col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(
            F.sum(money.to_cents("order_amount")).alias("cents"),
            count("order_id").alias("orders"),
        )
    )
    next_order_date = lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    gap_days = least(datediff(next_order_date, "order_date"), lit(LONG_WINDOW_DAYS))
    daily_totals = (
        customer_days.withColumn("wait", gap_days)
        .groupBy("order_date", "wait")
        .agg(
            zeroifnull(F.sum("cents")).alias("cents"),
            F.sum("orders").alias("orders"),
            count("customer_id").alias("customers"),
        )
    )

    age = col("age")
    in_short_window = age < SHORT_WINDOW_DAYS
    customers = when(age < col("wait"), col("customers"))
    return (
        daily_totals.withColumn(
            "age", explode(sequence(lit(0), lit(LONG_WINDOW_DAYS - 1)))
        )
        .groupBy(date_add("order_date", age).alias("order_date"))
        .agg(
            money.from_cents(F.sum(when(in_short_window, col("cents")))).alias(
                "revenue_7d"
            ),
            money.from_cents(F.sum("cents")).alias("revenue_28d"),
            F.sum("orders").alias("orders_28d"),
            F.sum(when(in_short_window, customers)).alias("customers_7d"),
            F.sum(customers).alias("customers_28d"),
            bool_or(age == 0).alias("has_orders"),
        )
        .filter("has_orders")
        .drop("has_orders")
    )
