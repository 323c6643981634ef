"""Assign refresh policies to the datasets in a catalog."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)


class RefreshTiming(NamedTuple):
    """A model's refresh interval and the lookback window in which all upstreams must update."""

    tick_minutes: int
    lookback_minutes: int


# Policies for materialized models, followed by the name, tag and folder that select the first three.
REFRESH_TIMINGS = {
    "clv": RefreshTiming(1, 5),
    "two_minute": RefreshTiming(2, 2),
    "mart": RefreshTiming(1, 10),
    "other": RefreshTiming(1, 1),
}
LIFETIME_VALUE_MODEL = "customer_lifetime_value"
TWO_MINUTE_TAG = "refresh_2min"
MARTS_FOLDER = "marts"


def is_model() -> Column:
    """Check whether a catalog row is a model built by a query, not a feed, file or script."""
    return col("resource_type") == "model"


def materialization() -> Column:
    """Return a model's materialization, defaulting to ``view``; null for other datasets."""
    return when(is_model(), coalesce("materialized", lit("view")))


def is_view() -> Column:
    """Check whether a catalog row is a view model. Never null."""
    return materialization().eqNullSafe("view")


def with_policies(catalog: DataFrame) -> DataFrame:
    """Add each model's ``materialization``, ``policy`` (first matching rule) and timing."""
    rules = {
        "view": is_view(),
        "clv": try_element_at("fqn", lit(-1)) == LIFETIME_VALUE_MODEL,
        "two_minute": array_contains("tags", TWO_MINUTE_TAG),
        "mart": array_contains("fqn", MARTS_FOLDER),
    }
    matched_policy = coalesce(
        *(when(condition, name) for name, condition in rules.items()), lit("other")
    )

    def lookup_timing(field: str) -> Column:
        values = [getattr(timing, field) for timing in REFRESH_TIMINGS.values()]
        return map_from_arrays(lit(list(REFRESH_TIMINGS)), lit(values))[col("policy")]

    return catalog.withColumns(
        {
            "materialization": materialization(),
            "policy": when(is_model(), matched_policy),
        }
    ).withColumns({field: lookup_timing(field) for field in RefreshTiming._fields})


def refresh_policies(catalog: DataFrame) -> DataFrame:
    """Return each dataset's refresh policy; the policy columns are null for non-models."""
    return with_policies(catalog).select(
        "dataset_id", "materialization", "policy", *RefreshTiming._fields
    )
