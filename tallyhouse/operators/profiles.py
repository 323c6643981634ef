"""Cross-source customer profiles, demographic breakdowns and identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    grouping_id,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions import money, scores
from tallyhouse.functions.columns import prevent_filter_pushdown
from tallyhouse.functions.text import mailbox
from tallyhouse.operators.customers import (
    SCORE_INPUT_COLUMNS,
    customers_by_duplicate_count,
    distinct_customers,
    order_totals,
    score_from_totals,
)
from tallyhouse.operators.graph import connected_groups
from tallyhouse.operators.joins import adaptive_skew_join
from tallyhouse.operators.web_activity import customer_activity

ATTRIBUTES = ["country", "age_group"]

# Aggregation level names for a cube over ATTRIBUTES, indexed by grouping ID.
LEVELS = ["country_age", "country", "age", "all"]


def with_demographics(df: DataFrame, demographics: DataFrame) -> DataFrame:
    """Add demographic attributes and the ``demographic_copies`` row count by customer ID.

    An attribute is null if the customer's demographics rows have conflicting values for it.
    """
    attribute_aggs = [
        when(F.min(name) == F.max(name), F.min(name)).alias(name) for name in ATTRIBUTES
    ]
    row_count = F.count("*").alias("demographic_copies")
    deduplicated = demographics.groupBy("customer_id").agg(*attribute_aggs, row_count)
    return df.join(deduplicated, "customer_id", "left").fillna(
        {"demographic_copies": 1}
    )


def customer_profiles(
    customers: DataFrame, orders: DataFrame, demographics: DataFrame, events: DataFrame
) -> DataFrame:
    """Return order totals, demographics, web activity and the highest CLV score per customer ID.

    Each source is aggregated to one row per ID, so all joins share the same partitioning. The score
    never decreases with the duplicate count, so the most duplicated customer row scores highest.
    """
    accounts = (
        distinct_customers(customers.filter(col("customer_id").isNotNull()))
        .groupBy("customer_id")
        .agg(F.min("signup_date").alias("signup_date"), F.max("copies").alias("copies"))
    )
    has_ordered = col("orders").isNotNull()
    return (
        with_demographics(accounts, demographics)
        .join(order_totals(orders), "customer_id", "left")
        .join(customer_activity(events), "customer_id", "left")
        .select(
            "customer_id",
            "signup_date",
            *ATTRIBUTES,
            zeroifnull("orders").alias("total_orders"),
            money.total_or_zero(money.from_cents(col("cents"))).alias("total_revenue"),
            "last_order_date",
            zeroifnull("event_count").alias("event_count"),
            col("session_end").alias("last_seen_at"),
            coalesce("converted", lit(False)).alias("converted"),
            when(has_ordered, score_from_totals(struct(*SCORE_INPUT_COLUMNS))).alias(
                "clv_score"
            ),
        )
    )


def value_by_demographics(
    customers: DataFrame, orders: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Aggregate lifetime value by country and age group, with subtotals and a grand total.

    The cube runs on pre-aggregated groups to avoid replicating customer rows for each level.
    """
    buyers = customers_by_duplicate_count(customers).join(
        order_totals(orders), "customer_id"
    )
    count, score = col("customers"), col("score")
    revenue = money.from_cents(
        col("cents"), count * col("copies") * col("demographic_copies")
    )
    group_totals = (
        with_demographics(buyers, demographics)
        .fillna("unknown", ATTRIBUTES)
        .withColumn("score", score_from_totals(struct(*SCORE_INPUT_COLUMNS)))
        .groupBy(*ATTRIBUTES)
        .agg(
            F.sum(count).alias("customers"),
            F.sum(
                when(scores.assign_clv_tier(score) == "platinum", count).otherwise(0)
            ).alias("platinum"),
            F.sum(revenue).alias("spent"),
            F.sum(score * count).alias("score"),
        )
    )
    cube = group_totals.cube(*ATTRIBUTES).agg(
        get(lit(LEVELS), grouping_id().cast("int")).alias("level"),
        F.sum("customers").alias("customer_count"),
        F.sum("platinum").alias("platinum_count"),
        F.sum("spent").alias("total_revenue"),
        money.mean(F.sum("score"), F.sum("customers")).alias("avg_clv_score"),
    )
    return cube.select("level", *cube.drop("level").columns)


def identity_groups(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Assign customer IDs to identity groups by shared mailbox, with group size and revenue.

    Each ID is linked only to the smallest ID on its mailbox, which avoids all-pairs edges.
    """
    valid_customers = customers.filter(col("customer_id").isNotNull())
    mailboxes = valid_customers.select(
        "customer_id", prevent_filter_pushdown(mailbox(col("email"))).alias("mailbox")
    )
    mailboxes = mailboxes.filter(col("mailbox").isNotNull())
    shared_mailboxes = (
        mailboxes.groupBy("mailbox")
        .agg(F.min("customer_id").alias("src"), F.max("customer_id").alias("largest"))
        .filter(col("src") < col("largest"))
    )
    edges = adaptive_skew_join(mailboxes, shared_mailboxes, ["mailbox"]).selectExpr(
        "src", "customer_id AS dst"
    )
    components = connected_groups(edges).toDF("customer_id", "group_id")

    customer_spend = order_totals(orders).select("customer_id", "cents")
    group_totals = (
        components.join(customer_spend, "customer_id", "left")
        .groupBy("group_id")
        .agg(F.count("*").alias("group_size"), F.sum("cents").alias("group_cents"))
    )
    revenue = money.from_cents(coalesce("group_cents", "cents", lit(0)))
    return (
        valid_customers.select("customer_id")
        .distinct()
        .join(customer_spend, "customer_id", "left")
        .join(
            adaptive_skew_join(components, group_totals, ["group_id"]),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            revenue.alias("group_revenue"),
        )
    )
