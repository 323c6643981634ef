"""Per-customer order metrics computed from staged tables.

Results are equivalent to joining customers to orders and then aggregating, so duplicate customer
or demographics rows multiply counts and sums. The implementation instead pre-aggregates orders by
customer id and multiplies the totals by the duplicate count.
Each task then shuffles one row per customer, regardless of how many orders that customer has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from tallyhouse.functions import money, scores
from tallyhouse.functions.times import days_between
from tallyhouse.operators.joins import adaptive_skew_join
from tallyhouse.operators.staging import CUSTOMER_COLUMNS

# The columns of the order totals that the scores depend on.
SCORE_INPUT_COLUMNS = ("orders", "cents", "completed")

# Order statuses that count as completed.
COMPLETED_STATUSES = ("completed",)


def order_totals(
    orders: DataFrame,
    *extra_keys: Column | str,
    completed_as: tuple[str, ...] = COMPLETED_STATUSES
) -> DataFrame:
    """Aggregate counts, sums and first/last dates per non-null customer id. Supports streaming."""
    is_completed = col("order_status").isin(*completed_as)
    cents = money.to_cents("order_amount")
    return (
        orders.filter(col("customer_id").isNotNull())
        .groupBy("customer_id", *extra_keys)
        .agg(
            count("order_id").alias("orders"),
            count("order_amount").alias("priced"),
            count_if(is_completed).alias("completed"),
            F.sum(cents).alias("cents"),
            F.sum(when(is_completed, cents).otherwise(0)).alias("completed_cents"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def distinct_customers(customers: DataFrame) -> DataFrame:
    """Deduplicate customer rows, recording each row's occurrence count in ``copies``."""
    return customers.groupBy(*customers.columns).agg(count("*").alias("copies"))


def customers_by_duplicate_count(customers: DataFrame) -> DataFrame:
    """Count distinct customer rows by id and duplicate count (``copies``).

    Customers in a group have identical metrics, and even an id with many rows has few groups.
    """
    groups = distinct_customers(customers).groupBy("customer_id", "copies")
    return groups.agg(count("*").alias("customers"))


def score_from_totals(totals: Column) -> Column:
    """Score lifetime value from an :func:`order_totals` struct scaled by the duplicate counts."""
    multiplicity = col("copies") * col("demographic_copies")
    total_spent = totals["cents"].cast("double") * multiplicity / 100
    component_scores = scores.customer_scores(
        totals["orders"] * multiplicity, total_spent, totals["completed"] * multiplicity
    )
    return scores.lifetime_value_score(component_scores)


def with_demographic_row_count(df: DataFrame, demographics: DataFrame) -> DataFrame:
    """Add ``demographic_copies``: the number of demographics rows per id, defaulting to 1."""
    counts = demographics.groupBy("customer_id").agg(
        count("*").alias("demographic_copies")
    )
    return df.join(counts, "customer_id", "left").fillna({"demographic_copies": 1})


def earliest_signups(customers: DataFrame) -> DataFrame:
    """Return the earliest ``signup_date`` for each non-null customer id."""
    customers_with_id = customers.filter(col("customer_id").isNotNull())
    return customers_with_id.groupBy("customer_id").agg(
        F.min("signup_date").alias("signup_date")
    )


def order_details(
    customers: DataFrame, orders: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Inner join orders to customers, including demographics where available."""
    with_demographics = adaptive_skew_join(
        customers, demographics, ["customer_id"], "left"
    )
    return adaptive_skew_join(with_demographics, orders, ["customer_id"]).select(
        *CUSTOMER_COLUMNS,
        *demographics.drop("customer_id", "gender").columns,
        *orders.drop("customer_id").columns,
        days_between("signup_date", "order_date").alias("days_from_signup_to_order"),
    )


def order_patterns(
    customers: DataFrame,
    orders: DataFrame,
    demographics: DataFrame,
    completed_as: tuple[str, ...] = COMPLETED_STATUSES,
) -> DataFrame:
    """Compute counts, spend, order span and completed orders for each customer with orders."""
    totals = order_totals(orders, completed_as=completed_as)
    return patterns_from_totals(customers, totals, demographics)


def patterns_from_totals(
    customers: DataFrame, totals: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Compute :func:`order_patterns` from precomputed :func:`order_totals`."""
    totals = with_demographic_row_count(totals, demographics)
    multiplicity = col("copies") * col("demographic_copies")
    total_spent = money.from_cents(col("cents"), multiplicity)
    deduped_customers = distinct_customers(customers)
    return adaptive_skew_join(totals, deduped_customers, ["customer_id"]).select(
        *CUSTOMER_COLUMNS,
        (col("orders") * multiplicity).alias("order_count"),
        total_spent.alias("total_spent"),
        money.mean(total_spent, col("priced") * multiplicity).alias("avg_order_amount"),
        "first_order_date",
        "last_order_date",
        days_between("first_order_date", "last_order_date").alias("order_span_days"),
        (col("completed") * multiplicity).alias("completed_orders"),
        money.from_cents(col("completed_cents"), multiplicity).alias(
            "completed_revenue"
        ),
    )


def customer_orders(enriched_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute order totals for every customer, with zeros for customers without orders."""
    deduped_customers = distinct_customers(enriched_customers)
    return customer_orders_from_totals(deduped_customers, order_totals(orders))


def customer_orders_from_totals(
    deduped_customers: DataFrame, totals: DataFrame
) -> DataFrame:
    """Compute :func:`customer_orders` from :func:`distinct_customers` and :func:`order_totals`."""
    multiplicity = col("copies")
    total_spent = money.from_cents(col("cents"), multiplicity)
    return adaptive_skew_join(
        deduped_customers, totals, ["customer_id"], "left"
    ).select(
        *deduped_customers.drop("copies").columns,
        zeroifnull(col("orders") * multiplicity).alias("total_orders"),
        money.total_or_zero(total_spent).alias("total_revenue"),
        zeroifnull(money.mean(total_spent, col("priced") * multiplicity)).alias(
            "avg_order_value"
        ),
        "first_order_date",
        "last_order_date",
    )


def with_segments(totals: DataFrame) -> DataFrame:
    """Add the value segment and the purchase frequency to rows of :func:`customer_orders`."""
    return totals.withColumns(
        {
            "customer_segment": scores.value_segment(col("total_revenue")),
            "purchase_frequency": scores.purchase_frequency(col("total_orders")),
        }
    )


def customer_segments(totals: DataFrame) -> DataFrame:
    """Add segment labels to :func:`customer_orders` and drop its date and email domain columns."""
    date_columns = [
        "signup_date",
        "days_since_signup",
        "first_order_date",
        "last_order_date",
    ]
    return with_segments(totals).drop(*date_columns, "email_domain")
