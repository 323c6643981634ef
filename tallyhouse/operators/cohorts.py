"""Monthly cohort retention and customer tier migration."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    last_day,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from tallyhouse.functions import money, scores
from tallyhouse.functions.times import month_number
from tallyhouse.operators.customers import (
    SCORE_INPUT_COLUMNS,
    customers_by_duplicate_count,
    earliest_signups,
    order_totals,
    score_from_totals,
    with_demographic_row_count,
)


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute active customers and revenue by signup cohort and months since signup."""
    signups = earliest_signups(customers).dropna()
    signups = signups.withColumn("cohort_month", trunc("signup_date", "month"))
    cohort_sizes = signups.groupBy("cohort_month").agg(count("*").alias("cohort_size"))

    offset = month_number("order_date") - month_number("cohort_month")
    activity = (
        order_totals(orders, "order_date")
        .join(signups, "customer_id")
        .filter(col("order_date") >= col("signup_date"))
        .groupBy("cohort_month", offset.alias("month_offset"))
        .agg(
            count_distinct("customer_id").alias("active_customers"),
            money.total_or_zero(money.from_cents(F.sum("cents"))).alias("revenue"),
        )
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        "revenue",
        F.sum("revenue").over(cumulative_window).alias("cumulative_revenue"),
    )


def tier_migration(
    customers: DataFrame,
    orders: DataFrame,
    demographics: DataFrame,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Count customers by previous and current tier at each month end.

    A tier can only change in a month with orders, so only those months are scored. Customers with
    the same transition and the same interval until their next order are aggregated first, and only
    those counts are exploded across the inactive months.
    """
    start, end = lit(first_month), lit(last_month)
    last_month_offset = month_number(end) - month_number(start)
    # Month offsets start at 0; everything before the first month is assigned to month -1.
    order_month = greatest(month_number("order_date") - month_number(start), lit(-1))
    monthly_totals = order_totals(
        orders.filter(col("order_date") <= last_day(end)), order_month.alias("since")
    )

    customer_window = Window.partitionBy("customer_id").orderBy("since")

    def build_running_totals(frame_end: int) -> Column:
        frame = customer_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return struct(
            *(F.sum(name).over(frame).alias(name) for name in SCORE_INPUT_COLUMNS)
        )

    intervals = monthly_totals.select(
        "customer_id",
        "since",
        coalesce(lead("since").over(customer_window) - 1, last_month_offset).alias(
            "until"
        ),
        build_running_totals(-1).alias("before"),
        build_running_totals(Window.currentRow).alias("after"),
    )
    customer_groups = with_demographic_row_count(
        customers_by_duplicate_count(customers), demographics
    )
    before, after = col("before"), col("after")
    transitions = (
        intervals.join(customer_groups, "customer_id")
        .withColumn(
            "before", when(before["orders"].isNotNull(), score_from_totals(before))
        )
        .withColumn("after", score_from_totals(after))
        .groupBy(
            "since",
            "until",
            when(before.isNull(), "none")
            .otherwise(scores.assign_clv_tier(before))
            .alias("tier_before"),
            scores.assign_clv_tier(after).alias("clv_tier"),
        )
        .agg(F.sum("customers").alias("customers"))
    )

    month = col("month")
    previous_tier = when(month == col("since"), col("tier_before")).otherwise(
        col("clv_tier")
    )
    return (
        transitions.withColumn("month", explode(sequence("since", "until")))
        .filter(month >= 0)
        .groupBy(
            last_day(add_months(start, month)).alias("month_end"),
            previous_tier.alias("previous_tier"),
            "clv_tier",
        )
        .agg(F.sum("customers").alias("customer_count"))
    )
