"""Customer and order streams. Each function starts a query that keeps ``table`` up to date.

Ages in days would go stale if stored, so they are computed when the table is read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import days_since_sql
from tallyhouse.operators import customers, daily_orders, staging
from tallyhouse.operators.joins import null_safe_join, union_all
from tallyhouse.operators.lifetime_value import lifetime_value, score_customers
from tallyhouse.operators.narrowing import on_dates_of, touched_by, whole
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.versions import Batch
from tallyhouse.sources.warehouse import Table
from tallyhouse.streaming.feed import StreamSource

_ORDER_AGE = {"days_since_order": days_since_sql("order_date")}
_CUSTOMER_AGE = {"days_since_signup": days_since_sql("signup_date")}


def keep_enriched_orders(feed: StreamSource, table: Table) -> StreamingQuery:
    """Append each order row, enriched with its size category."""
    orders = staging.with_size_category(feed.read("raw_orders"))
    return feed.append_to(table, orders, computed=_ORDER_AGE)


def keep_enriched_customers(feed: StreamSource, table: Table) -> StreamingQuery:
    """Append each customer row, enriched with its email domain."""
    customers_df = staging.with_email_domain(feed.read("raw_customers"))
    return feed.append_to(table, customers_df, computed=_CUSTOMER_AGE)


def keep_order_summary(feed: StreamSource, table: Table) -> StreamingQuery:
    """Maintain the daily order summary with a stateless query that does not depend on the clock.

    A helper table stores the distinct (date, customer) pairs. Each micro-batch appends the pairs
    that are new for its dates, then adds their count and its order metrics to the existing summary
    rows for those dates.
    """
    pair_columns = ["order_date", "customer_id"]
    pairs_table = feed.warehouse.table(
        "live_state.daily_customers", pair_columns, ("order_date", "month")
    )

    def update_summary(orders: DataFrame, batch: Batch) -> None:
        new_pairs = (
            orders.filter(isnotnull("customer_id")).select(pair_columns).distinct()
        )
        if not table.exists():
            pairs_table.append(
                new_pairs.withColumn("batch", lit(batch.number)), batch=batch
            )
            table.replace(daily_orders.summary_with_priced_orders(orders), batch=batch)
            return
        months = pairs_table.periods_of(orders)
        date_filter = on_dates_of(orders, "order_date")
        new_pairs = null_safe_join(
            new_pairs,
            date_filter(pairs_table.read_periods(months)).drop("batch"),
            pair_columns,
            "anti",
        )
        pairs_table.append(
            new_pairs.withColumn("batch", lit(batch.number)), batch=batch
        )
        inserted_pairs = pairs_table.read_periods(months).filter(
            col("batch") == batch.number
        )
        existing_summary = date_filter(table.read_periods(table.periods_of(orders)))
        summary = daily_orders.add_to_summary(existing_summary, orders, inserted_pairs)
        table.upsert(
            summary, ["order_date"], orders.select("order_date").distinct(), batch=batch
        )

    return feed.apply_to(
        table, staging.with_size_category(feed.read("raw_orders")), update_summary
    )


def keep_lifetime_values(feed: StreamSource, table: Table) -> StreamingQuery:
    """Maintain the lifetime value mart, rescoring customers whose order totals change in state."""
    customers_df = staging.stage_customers(feed.read_fixed("raw_customers"))
    demographics = feed.read_fixed("customer_demographics")

    def rescore_customers(totals: DataFrame, batch: Batch) -> None:
        if table.exists():
            customer_filter = touched_by(totals, "customer_id")
        else:
            # With no customers, the join would short-circuit before the totals are saved to state.
            customer_filter = whole
            totals = materialize(totals)
        patterns = customers.patterns_from_totals(
            customer_filter(customers_df), totals, customer_filter(demographics)
        )
        table.upsert(
            lifetime_value(score_customers(patterns)), ["customer_id"], batch=batch
        )

    orders = staging.stage_orders(feed.read("raw_orders"))
    return feed.apply_to(table, customers.order_totals(orders), rescore_customers)


def keep_customer_orders(feed: StreamSource, table: Table) -> StreamingQuery:
    """Maintain per-customer order totals and segments from the customer and order streams.

    A stream-stream join would keep every order in state. Instead, each stream is aggregated
    separately and upserted into a helper table, where the ids that changed on either side are
    joined. Orders that arrive before their customer are retained indefinitely in one totals row.
    """
    state_table = feed.warehouse.table(
        "live_state.customers_and_totals", ["customer_id"]
    )
    customer_counts = customers.distinct_customers(
        staging.with_email_domain(feed.read("raw_customers"))
    )
    order_totals = customers.order_totals(staging.stage_orders(feed.read("raw_orders")))
    is_customer = col("is_customer")

    def upsert_customer_orders(changes: DataFrame, batch: Batch) -> None:
        state_table.upsert(
            changes, ["is_customer", *staging.CUSTOMER_COLUMNS], batch=batch
        )
        state_df = state_table.read(
            narrow=touched_by(changes, "customer_id") if table.exists() else whole
        )
        customer_orders = customers.customer_orders_from_totals(
            state_df.filter(is_customer).select(*customer_counts.columns),
            state_df.filter(~is_customer).select(*order_totals.columns),
        )
        segmented_df = customers.with_segments(customer_orders)
        table.upsert(segmented_df, ["customer_id"], batch=batch, computed=_CUSTOMER_AGE)

    combined_df = union_all([customer_counts, order_totals]).withColumn(
        "is_customer", isnotnull("copies")
    )
    return feed.apply_to(table, combined_df, upsert_customer_orders)
