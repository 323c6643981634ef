"""Forecast each customer's repeat purchase probability and spend for the next quarter.

A *snapshot* pairs each customer's features from before a cutoff date with labels from the quarter
starting on that date. Models train on snapshots of all earlier quarters, whose labels precede the
prediction cutoff, which prevents data leakage. Features and weights are independent of the
currency unit, and amounts are not clipped.
"""

from calendar import monthrange
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from statistics import median
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    nvl,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions import money
from tallyhouse.functions.times import calendar_day
from tallyhouse.learning.linear import AMOUNT, CHANCE, LinearModel
from tallyhouse.sources.scratch import cached

HALF_LIFE_DAYS = 90

# Days above this multiple of the median daily order count are bulk loads, such as migrations.
BULK_DAY_FACTOR = 30

# Customers below this purchase probability are treated as lapsed, with zero expected spend.
LAPSED_THRESHOLD = 0.2

ORDER_FEATURES = [
    "log_orders",
    "log_recent_orders",
    "log_recency",
    "log_tenure",
    "only_bulk",
]
WEB_FEATURES = ["log_recent_events", "log_event_recency"]
COUNT_FEATURES = ["recent_orders", "log_relative_income"]


@dataclass(frozen=True)
class OrderCalendar:
    """Training cutoffs and bulk load dates derived from daily order counts before a cutoff.

    ``quarters`` holds the start dates of earlier quarters with both orders and prior order history.
    Orders on ``bulk_days`` are counted, but their dates do not reflect purchase frequency.
    """

    quarters: list[date]
    bulk_days: list[date]

    @classmethod
    def before(
        cls, orders: DataFrame, cutoff: date, bulk_factor: float = BULK_DAY_FACTOR
    ) -> Self:
        """Build the calendar from all ``orders`` before ``cutoff``."""
        past_orders = orders.filter(col("order_date") < cutoff)
        daily_counts = dict(past_orders.groupBy("order_date").count().collect())
        median_count = median(daily_counts.values()) if daily_counts else 0
        month_lags = (
            (cutoff.year - day.year) * 12 + cutoff.month - day.month
            for day in daily_counts
        )
        quarter_lags = {
            (lag - (day.day >= cutoff.day)) // 3 + 1
            for lag, day in zip(month_lags, daily_counts)
        }
        return cls(
            [shift_quarters(cutoff, -lag) for lag in sorted(quarter_lags)[:-1]],
            sorted(
                day
                for day, count in daily_counts.items()
                if count > bulk_factor * median_count
            ),
        )


def shift_quarters(day: date, quarters: int) -> date:
    """Shift a date by the given number of quarters, clamping to the last day of the month."""
    year, month = divmod(day.year * 12 + day.month - 1 + 3 * quarters, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def build_order_snapshots(
    orders: DataFrame, cutoffs: list[date], bulk_days: list[date]
) -> DataFrame:
    """Build order features and labels for each ``cutoff`` and each customer with a prior order.

    ``order_value`` estimates the mean amount in log space to limit the impact of data entry errors.
    """
    day = col("order_date")
    amount = col("order_amount")
    cutoff = col("cutoff")
    is_past = day < cutoff
    is_future = day >= cutoff
    is_non_bulk = ~day.isin(list(map(calendar_day, bulk_days)))
    order_age = when(is_past, datediff(cutoff, day))
    non_bulk_age = when(is_non_bulk, order_age)

    def sum_net_spend(in_period: Column) -> Column:
        return greatest(money.total(when(in_period, amount)), lit(0))

    def aggregate_ages(agg_func: Callable[[Column], Column]) -> Column:
        """Aggregate order ages, using bulk load dates only if the customer has no others."""
        return coalesce(agg_func(non_bulk_age), agg_func(order_age))

    log_amount = when(is_past & (amount > 0), log(amount))
    log_mean, second_moment = (
        avg(F.pow(log_amount, n).cast("decimal(18,12)")) for n in (1, 2)
    )
    log_variance = second_moment.cast("double") - F.pow(log_mean, 2)
    return (
        _explode_cutoffs(orders.filter(col("customer_id").isNotNull()), cutoffs)
        .filter(day < add_months(cutoff, 3))
        .groupBy("customer_id", cutoff)
        .agg(
            F.min(order_age).cast("long").alias("recency_days"),
            sum_net_spend(is_past & (day >= add_months(cutoff, -3))).alias(
                "previous_spend"
            ),
            log1p(F.count(order_age)).alias("log_orders"),
            aggregate_ages(_time_decayed_count).alias("recent_orders"),
            log1p(aggregate_ages(_time_decayed_count)).alias("log_recent_orders"),
            log1p(aggregate_ages(F.min)).alias("log_recency"),
            log1p(aggregate_ages(F.max)).alias("log_tenure"),
            (F.count(non_bulk_age) == 0).cast("double").alias("only_bulk"),
            zeroifnull(exp(log_mean + log1p(log_variance / 2))).alias("order_value"),
            bool_or(is_future).alias("ordered_again"),
            sum_net_spend(is_future).alias("actual_spend"),
            count_if(is_future & is_non_bulk).alias("next_orders"),
            bool_or(is_future & is_non_bulk).alias("returned"),
        )
        .filter(col("recency_days").isNotNull())
    )


def build_repeat_purchase_snapshots(
    orders: DataFrame,
    daily_events: DataFrame,
    cutoffs: list[date],
    bulk_days: list[date],
) -> DataFrame:
    """Extend :func:`build_order_snapshots` with web features from :func:`count_daily_events`."""
    event_age = datediff("cutoff", "day")
    web_features = (
        _explode_cutoffs(daily_events, cutoffs)
        .filter(event_age > 0)
        .groupBy("customer_id", "cutoff")
        .agg(
            log1p(_time_decayed_count(event_age, col("count"))).alias(
                "log_recent_events"
            ),
            log1p(F.min(event_age)).alias("log_event_recency"),
        )
    )
    return (
        build_order_snapshots(orders, cutoffs, bulk_days)
        .join(web_features, ["customer_id", "cutoff"], "left")
        .fillna({"log_recent_events": 0.0})
        .withColumn("log_event_recency", coalesce("log_event_recency", "log_tenure"))
    )


def count_daily_events(events: DataFrame) -> DataFrame:
    """Return the event ``count`` per customer and ``day``."""
    day = col("event_timestamp").cast("date").alias("day")
    return events.groupBy("customer_id", day).count()


def build_spend_snapshots(
    orders: DataFrame,
    demographics: DataFrame,
    cutoffs: list[date],
    bulk_days: list[date],
) -> DataFrame:
    """Extend :func:`build_order_snapshots` with centered log income, mean-imputed if missing."""
    valid_incomes = demographics.filter(col("household_income") > 0)
    mean_log_income = avg(log("household_income").cast("decimal(18,12)")).cast("double")
    log_relative_income = (
        col("log_income") - valid_incomes.agg(mean_log_income).scalar()
    )
    incomes = valid_incomes.groupBy("customer_id").agg(
        mean_log_income.alias("log_income")
    )
    incomes = incomes.select(
        "customer_id", log_relative_income.alias("log_relative_income")
    )
    snapshots = build_order_snapshots(orders, cutoffs, bulk_days).join(
        incomes, "customer_id", "left"
    )
    return snapshots.fillna({"log_relative_income": 0.0})


def fit_repeat_purchase(
    orders: DataFrame, daily_events: DataFrame, calendar: OrderCalendar
) -> LinearModel:
    """Fit a next-quarter purchase probability model on :func:`build_repeat_purchase_snapshots`."""
    snapshots = build_repeat_purchase_snapshots(
        orders, daily_events, calendar.quarters, calendar.bulk_days
    )
    with cached(snapshots) as train_df:
        return LinearModel.fit(
            train_df, ORDER_FEATURES + WEB_FEATURES, "returned", CHANCE
        )


def fit_future_spend(
    orders: DataFrame, demographics: DataFrame, calendar: OrderCalendar
) -> tuple[LinearModel, LinearModel]:
    """Fit models for purchase probability and for the order value multiplier given a purchase.

    The multiplier is the order count, modeled as linear in recent orders so that predictions scale
    proportionally for high-volume accounts. It is then calibrated by the median quarterly ratio of
    actual to predicted total spend.
    """
    snapshots = build_spend_snapshots(
        orders, demographics, calendar.quarters, calendar.bulk_days
    )
    with cached(snapshots) as train_df:
        purchase_model = LinearModel.fit(train_df, ORDER_FEATURES, "returned", CHANCE)
        count_model = LinearModel.fit(
            train_df.filter("returned"), COUNT_FEATURES, "next_orders", AMOUNT
        )
        predicted_spend = expected_spend(purchase_model, count_model, lapsed_below=0)
        spend_ratio = try_divide(F.sum("actual_spend"), F.sum(predicted_spend))
        quarterly_ratios = train_df.groupBy("cutoff").agg(
            spend_ratio.alias("shortfall")
        )
        (scale_factor,) = quarterly_ratios.agg(
            nvl(F.median("shortfall"), lit(1.0))
        ).first()
        return purchase_model, count_model.scaled(scale_factor)


def expected_spend(
    purchase_model: LinearModel,
    count_model: LinearModel,
    lapsed_below: float = LAPSED_THRESHOLD,
) -> Column:
    """Predict spend for :func:`build_spend_snapshots` rows with :func:`fit_future_spend` models."""
    spend = purchase_model.prediction() * count_model.prediction() * col("order_value")
    return when(purchase_model.prediction() < lapsed_below, 0.0).otherwise(spend)


def _explode_cutoffs(df: DataFrame, cutoffs: list[date]) -> DataFrame:
    cutoff_array = array(*map(calendar_day, cutoffs)).cast("array<date>")
    return df.withColumn("cutoff", explode(cutoff_array))


def _time_decayed_count(age: Column, count: Column | int = 1) -> Column:
    """Aggregate a count with exponential time decay, summing integers for deterministic results."""
    scaled_weight = (F.pow(0.5, age / HALF_LIFE_DAYS) * 1e6).cast("long")
    return F.sum(scaled_weight * count) / 1e6
