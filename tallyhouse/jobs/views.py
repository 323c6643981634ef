"""Jobs that register a view in the Spark session and return it without materializing any rows."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.project import Project


def stg_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all customer rows unchanged, with their signup dates."""
    return Project(spark, input_dir, output_dir).expose("stg_customers")


def stg_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all orders with the amount cast to a two-place decimal, or null if the cast fails."""
    return Project(spark, input_dir, output_dir).expose("stg_orders")


def stg_products(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all product catalog rows with the price cast to a two-place decimal."""
    return Project(spark, input_dir, output_dir).expose("stg_products")


def stg_web_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all web events with the timestamp string parsed, or null if it is invalid."""
    return Project(spark, input_dir, output_dir).expose("stg_web_events")


def stg_customer_demographics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all demographics rows with income cast to a decimal, or null if the cast fails."""
    return Project(spark, input_dir, output_dir).expose("stg_customer_demographics")


def int_customer_order_details(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all orders with customer details, demographics and days from signup to order."""
    return Project(spark, input_dir, output_dir).expose("int_customer_order_details")


def int_order_patterns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return order counts, spend, date span and completed orders for each customer with orders."""
    return Project(spark, input_dir, output_dir).expose("int_order_patterns")


def int_customer_scoring(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return frequency, monetary and reliability scores (1 to 5) for each customer with orders."""
    return Project(spark, input_dir, output_dir).expose("int_customer_scoring")
