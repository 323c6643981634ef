"""Customer scores, lifetime value tiers and the tier report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions import money, scores


def score_customers(patterns: DataFrame) -> DataFrame:
    """Add frequency, monetary and reliability scores and the completion rate for each customer."""
    order_count = col("order_count")
    completed_orders = col("completed_orders")
    completion_rate = money.two_decimals(
        scores.completion_rate(completed_orders, order_count)
    )
    scored = patterns.withColumns(
        scores.customer_scores(order_count, col("total_spent"), completed_orders)
    )
    return scored.select(
        *patterns.columns,
        "frequency_score",
        "monetary_score",
        completion_rate.alias("completion_rate"),
        "reliability_score",
    )


def lifetime_value(scored: DataFrame) -> DataFrame:
    """Return each scored customer with the weighted ``clv_score`` and its ``clv_tier``."""
    base_cols = scored.drop("completed_orders", "completion_rate").columns
    clv_df = scored.select(
        *base_cols, "completion_rate", scores.lifetime_value_score().alias("clv_score")
    )
    return clv_df.withColumn("clv_tier", scores.assign_clv_tier(col("clv_score")))


def tier_report(scored: DataFrame) -> DataFrame:
    """Aggregate customer count, mean scores, mean spend and revenue per tier."""

    def rounded_mean(col_name: str) -> Column:
        return money.two_decimals(money.mean(F.sum(col_name), count(col_name))).alias(
            f"avg_{col_name}"
        )

    return (
        lifetime_value(scored)
        .groupBy("clv_tier")
        .agg(
            count("*").alias("customer_count"),
            *map(rounded_mean, [*scores.SCORE_WEIGHTS, "total_spent"]),
            F.sum("total_spent").alias("total_revenue"),
        )
    )
