"""Data quality checks for constraints that the marts assume but the raw sources do not enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    trunc,
    when,
    zeroifnull,
)

from tallyhouse.functions import money
from tallyhouse.functions.times import read_time
from tallyhouse.operators.customers import earliest_signups, with_demographic_row_count
from tallyhouse.operators.daily_orders import COUNTED_STATUSES
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.staging import stage_customers
from tallyhouse.operators.web_activity import COUNTERS

# Maps each table name to (check name, column, accepted values).
_EXPECTED_VALUES = {
    "raw_orders": ("other_status", "status", COUNTED_STATUSES),
    "web_events": ("other_event_type", "event_type", tuple(COUNTERS.values())),
}
_TABLES_WITH_CUSTOMER_ID = ("raw_orders", "customer_demographics", "web_events")


def run_source_checks(sources: dict[str, DataFrame]) -> DataFrame:
    """Return failing and total row counts per check, given the five sources keyed by table name."""
    signups = earliest_signups(stage_customers(sources["raw_customers"]))
    table_reports = [_check_key_and_values(table, df) for table, df in sources.items()]
    reference_reports = [
        _check_customer_references(table, sources[table], signups)
        for table in _TABLES_WITH_CUSTOMER_ID
    ]
    return union_all([*table_reports, *reference_reports])


def _check_key_and_values(table: str, df: DataFrame) -> DataFrame:
    """Check for null keys, duplicate keys and unexpected values. The first column is the key."""
    key, total = df.columns[0], F.count("*")
    failure_counts = {
        "null_key": total - F.count(key),
        "repeated_key": F.count(key) - count_distinct(key),
    }
    if table in _EXPECTED_VALUES:
        check, column, expected = _EXPECTED_VALUES[table]
        failure_counts[check] = total - count_if(col(column).isin(*expected))
    return _build_check_report(table, df, total, failure_counts)


def _check_customer_references(
    table: str, df: DataFrame, signups: DataFrame
) -> DataFrame:
    """Check that each referenced customer exists and that orders do not predate signup."""
    failure_conditions = {
        "unknown_customer": isnotnull("customer_id") & isnull("known")
    }
    keys = ["customer_id"]
    if "order_date" in df.columns:
        failure_conditions["before_signup"] = col("order_date") < col("signup_date")
        keys.append("order_date")
    known_customers = signups.withColumn("known", lit(True))
    reference_counts = (
        df.groupBy(*keys).count().join(known_customers, "customer_id", "left")
    )

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    failure_counts = {
        check: count_rows_where(condition)
        for check, condition in failure_conditions.items()
    }
    return _build_check_report(
        table, reference_counts, count_rows_where(lit(True)), failure_counts
    )


def _build_check_report(
    table: str, df: DataFrame, total: Column, failure_counts: dict[str, Column]
) -> DataFrame:
    count_aggs = [count.alias(check) for check, count in failure_counts.items()]
    return (
        df.agg(total.alias("total_rows"), *count_aggs)
        .unpivot("total_rows", list(failure_counts), "check_name", "failing_rows")
        .select(
            lit(table).alias("table_name"), "check_name", "failing_rows", "total_rows"
        )
    )


def failed_casts(
    raw_orders: DataFrame, demographics: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row per non-null raw value that becomes null when cast during staging."""

    def find_cast_failures(
        table: str, df: DataFrame, column: str, cast_value: Column
    ) -> DataFrame:
        return df.filter(col(column).isNotNull() & cast_value.isNull()).select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            col(df.columns[0]).alias("row_id"),
            col(column).alias("raw"),
        )

    amount, income, raw_timestamp = map(
        col, ("amount", "household_income", "event_timestamp")
    )
    numeric_failures = [
        find_cast_failures(
            "raw_orders", raw_orders, "amount", money.round_to_amount(amount)
        ),
        find_cast_failures(
            "customer_demographics",
            demographics,
            "household_income",
            money.to_amount(income),
        ),
    ]
    timestamp_failures = find_cast_failures(
        "web_events", events, "event_timestamp", read_time(raw_timestamp)
    )
    return union_all(
        [
            union_all(numeric_failures).withColumnRenamed("raw", "raw_number"),
            timestamp_failures.withColumnRenamed("raw", "raw_text"),
        ]
    )


def reconcile_revenue(
    customers: DataFrame, orders: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Reconcile monthly revenue between the daily summary and the lifetime value mart.

    The mart excludes orders with no matching customer, while duplicate customer and demographics
    rows inflate its revenue.
    """
    monthly = orders.groupBy(
        "customer_id", trunc("order_date", "month").alias("order_month")
    )
    monthly = monthly.agg(F.sum(money.to_cents("order_amount")).alias("cents"))
    accounts = customers.groupBy("customer_id").agg(F.count("*").alias("copies"))
    accounts = with_demographic_row_count(accounts, demographics)

    copies = col("copies")
    demographic_copies = col("demographic_copies")
    multipliers = {
        "summary_revenue": lit(1),
        "unmatched_revenue": when(copies.isNull(), 1),
        "customer_repeat_revenue": copies - 1,
        "demographics_repeat_revenue": copies * (demographic_copies - 1),
        "clv_revenue": copies * demographic_copies,
    }
    revenue_aggs = [
        money.total_or_zero(F.sum(money.from_cents(col("cents"), multiplier))).alias(
            name
        )
        for name, multiplier in multipliers.items()
    ]
    return (
        monthly.join(accounts, "customer_id", "left")
        .groupBy("order_month", copies, demographic_copies)
        .agg(F.sum("cents").alias("cents"))
        .groupBy("order_month")
        .agg(*revenue_aggs)
    )
