"""Business rules that map order metrics to sizes, scores, tiers and segments."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from tallyhouse.functions.columns import bucket_by_thresholds

# Bucket thresholds as (inclusive lower bound, label), in descending order.
ORDER_SIZES = ((300, "large"), (100, "medium"))
FREQUENCY_SCORES = ((5, 5), (3, 4), (2, 3), (1, 2))
MONETARY_SCORES = ((500, 5), (300, 4), (150, 3), (50, 2))
RELIABILITY_SCORES = ((0.9, 5), (0.7, 4), (0.5, 3), (0.3, 2))
TIERS = ((4, "platinum"), (3, "gold"), (2, "silver"))
VALUE_SEGMENTS = ((500, "high_value"), (200, "medium_value"))
PURCHASE_FREQUENCIES = ((3, "frequent"), (1, "occasional"))

# The weight of each score in the lifetime value score.
SCORE_WEIGHTS = {
    "frequency_score": Decimal("0.35"),
    "monetary_score": Decimal("0.45"),
    "reliability_score": Decimal("0.20"),
}


def order_size(raw_amount: Column, sizes: tuple = ORDER_SIZES) -> Column:
    """Classify an order by its unrounded amount: 299.996 is stored as 300.00 but is medium."""
    return bucket_by_thresholds(raw_amount, sizes, "small")


def completion_rate(completed_count: Column, order_count: Column) -> Column:
    """Return the unrounded fraction of orders completed, or 0 if there are no orders."""
    return coalesce(try_divide(completed_count, order_count), lit(0.0))


def customer_scores(
    order_count: Column, total_spend: Column, completed_count: Column
) -> dict[str, Column]:
    """Return the frequency, monetary and reliability scores (1 to 5), keyed by column name."""
    return {
        "frequency_score": bucket_by_thresholds(order_count, FREQUENCY_SCORES, 1),
        "monetary_score": bucket_by_thresholds(total_spend, MONETARY_SCORES, 1),
        "reliability_score": bucket_by_thresholds(
            completion_rate(completed_count, order_count), RELIABILITY_SCORES, 1
        ),
    }


def lifetime_value_score(scores: dict[str, Column] | None = None) -> Column:
    """Return the weighted sum of ``scores``, which default to the columns in ``SCORE_WEIGHTS``.

    The result is a decimal, so floating-point error cannot put a score of exactly 3.00 below its
    tier threshold.
    """
    scores = scores or {name: col(name) for name in SCORE_WEIGHTS}
    hundredths = sum(
        scores[name] * int(weight * 100) for name, weight in SCORE_WEIGHTS.items()
    )
    return (hundredths * Decimal("0.01")).cast("decimal(18,2)")


def assign_clv_tier(score: Column) -> Column:
    """Map a customer lifetime value score to its tier."""
    return bucket_by_thresholds(score, TIERS, "bronze")


def value_segment(revenue: Column) -> Column:
    """Map revenue to a value segment; ``no_purchases`` if refunds equal or exceed purchases."""
    return bucket_by_thresholds(
        revenue,
        VALUE_SEGMENTS,
        when(revenue > 0, "low_value").otherwise("no_purchases"),
    )


def purchase_frequency(order_count: Column) -> Column:
    """Map a customer's order count to a purchase frequency label."""
    return bucket_by_thresholds(order_count, PURCHASE_FREQUENCIES, "inactive")
