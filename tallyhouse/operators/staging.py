"""Staging transformations that rename and cast the columns of the raw tables.

Nothing is dropped, trimmed or deduplicated. Values that fail to cast become null and are reported
by the data quality checks.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.columns import prevent_filter_pushdown
from tallyhouse.functions.money import to_amount, round_to_amount
from tallyhouse.functions.scores import ORDER_SIZES, order_size
from tallyhouse.functions.text import email_domain
from tallyhouse.functions.times import days_between, read_time

# The sources declare no keys, so a customer is a distinct combination of all five columns.
CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "signup_date"]
ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "order_amount",
    "order_status",
]


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """Rename ``created_at`` to ``signup_date``."""
    return raw_customers.withColumnRenamed("created_at", "signup_date")


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Stage orders with ``order_amount`` rounded to exact cents and ``order_status`` unchanged."""
    typed_orders = raw_orders.withColumn("amount", round_to_amount(col("amount")))
    return typed_orders.withColumnsRenamed(
        {"amount": "order_amount", "status": "order_status"}
    )


def stage_products(catalog: DataFrame) -> DataFrame:
    """Cast ``price`` to a decimal amount and rename ``name`` to ``product_name``."""
    typed_products = catalog.withColumn("price", to_amount(col("price")))
    return typed_products.withColumnRenamed("name", "product_name")


def stage_demographics(demographics: DataFrame) -> DataFrame:
    """Cast ``household_income`` to a decimal amount."""
    return demographics.withColumn(
        "household_income", to_amount(col("household_income"))
    )


def stage_web_events(raw_events: DataFrame) -> DataFrame:
    """Parse the ``event_timestamp`` string as a timestamp."""
    return raw_events.withColumn("event_timestamp", read_time(col("event_timestamp")))


def timed_events(raw_events: DataFrame) -> DataFrame:
    """Return staged events that have a valid timestamp."""
    event_time = col("event_timestamp")
    parsed_events = raw_events.withColumn(
        "event_timestamp", prevent_filter_pushdown(read_time(event_time))
    )
    return parsed_events.filter(event_time.isNotNull())


def timed_customer_events(raw_events: DataFrame, *event_types: str) -> DataFrame:
    """Return :func:`timed_events` with a non-null customer ID, optionally filtered by type."""
    events = raw_events.filter(col("customer_id").isNotNull())
    if event_types:
        events = events.filter(col("event_type").isin(*event_types))
    return timed_events(events)


def with_email_domain(raw_customers: DataFrame) -> DataFrame:
    """Stage customers and add the email domain, the date-independent part of enrichment."""
    return stage_customers(raw_customers).withColumn(
        "email_domain", email_domain(col("email"))
    )


def with_days_since_signup(customers: DataFrame, as_of: date) -> DataFrame:
    """Add the number of days from signup to ``as_of`` as the column after ``signup_date``."""
    age_days = days_between("signup_date", lit(as_of)).alias("days_since_signup")
    return customers.select(
        *CUSTOMER_COLUMNS, age_days, *customers.drop(*CUSTOMER_COLUMNS).columns
    )


def enrich_customers(raw_customers: DataFrame, as_of: date) -> DataFrame:
    """Stage customers and add the days since signup and the email domain."""
    return with_days_since_signup(with_email_domain(raw_customers), as_of)


def with_size_category(raw_orders: DataFrame, sizes: tuple = ORDER_SIZES) -> DataFrame:
    """Stage orders and add the size category, the date-independent part of enrichment."""
    category = order_size(col("amount"), sizes)
    return stage_orders(raw_orders.withColumn("order_size_category", category))


def with_days_since_order(orders: DataFrame, as_of: date) -> DataFrame:
    """Add the number of days from the order date to ``as_of`` to orders with a size category."""
    age_days = days_between("order_date", lit(as_of))
    return orders.select(
        *ORDER_COLUMNS, age_days.alias("days_since_order"), "order_size_category"
    )


def enrich_orders(
    raw_orders: DataFrame, as_of: date, sizes: tuple = ORDER_SIZES
) -> DataFrame:
    """Stage orders and add their age in days and size category."""
    return with_days_since_order(with_size_category(raw_orders, sizes), as_of)
