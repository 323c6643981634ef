"""Find missing, stale and ready-to-rebuild datasets from a catalog, its lineage and its update log.

The log is aggregated to one row per dataset, or per dataset and tick, before joining the lineage.
``upstreams`` holds distinct pairs of ``dataset_id`` and ``upstream_id``. Functions that take
``now`` ignore later updates.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.times import floor_to_tick, timestamp_ntz_literal
from tallyhouse.operators.joins import find_hot_keys, salted_join, adaptive_skew_join
from tallyhouse.operators.policies import is_model, is_view, with_policies

READINESS_MINUTES = 10


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return each dataset's update count and latest update. Also supports streaming input."""
    update_record = struct("updated_at", "update_id", "code_version", "row_count")
    return (
        updates.groupBy("dataset_id")
        .agg(count("*").alias("update_count"), F.max(update_record).alias("last"))
        .select(
            "dataset_id",
            "update_count",
            col("last.update_id").alias("last_update_id"),
            col("last.updated_at").alias("last_updated_at"),
            "last.code_version",
            "last.row_count",
        )
    )


def missing_datasets(
    catalog: DataFrame, updates: DataFrame, now: datetime
) -> DataFrame:
    """Return datasets that are defined but have never been built."""
    never_built = catalog.join(_last_builds(updates, now), "dataset_id", "anti")
    return never_built.select(
        "dataset_id", "project_id", "dataset_key", "resource_type"
    )


def views_due(catalog: DataFrame, updates: DataFrame, now: datetime) -> DataFrame:
    """Return views that were never built or whose code has changed since their last build."""
    return (
        catalog.filter(is_view())
        .join(_last_builds(updates, now), "dataset_id", "left")
        .select(
            "dataset_id",
            _view_refresh_reason().alias("reason"),
            "code_version",
            "built_version",
        )
        .filter(col("reason").isNotNull())
    )


def older_than_upstreams(
    upstreams: DataFrame, updates: DataFrame, now: datetime
) -> DataFrame:
    """Return datasets whose last update is older than that of at least one upstream."""
    builds = _last_builds(updates, now).select("dataset_id", "last_updated_at")
    upstream_times = adaptive_skew_join(
        upstreams, builds.toDF("upstream_id", "upstream_at"), ["upstream_id"]
    )
    return (
        adaptive_skew_join(upstream_times, builds, ["dataset_id"])
        .filter(col("upstream_at") > col("last_updated_at"))
        .groupBy("dataset_id", "last_updated_at")
        .agg(
            count("*").alias("newer_upstreams"),
            F.max("upstream_at").alias("newest_upstream_at"),
        )
    )


def idle_tables_ready(
    catalog: DataFrame,
    upstreams: DataFrame,
    updates: DataFrame,
    runs: DataFrame,
    now: datetime,
) -> DataFrame:
    """Flag whether each materialized model is idle and all its non-view upstreams are fresh."""
    views = catalog.filter(is_view()).select(col("dataset_id").alias("upstream_id"))
    stored_upstreams = adaptive_skew_join(upstreams, views, ["upstream_id"], "anti")
    is_fresh = col("upstream_at") >= floor_to_tick(
        timestamp_ntz_literal(now), READINESS_MINUTES
    )
    upstream_counts = (
        _with_upstream_times(stored_upstreams, updates, now)
        .groupBy("dataset_id")
        .agg(
            count("*").alias("upstream_count"),
            count_if(is_fresh).alias("updated_count"),
        )
    )
    active_builds = (
        runs.filter(col("ended_at").isNull()).select("dataset_id").distinct()
    )
    all_updated = col("updated_count") == col("upstream_count")
    return (
        catalog.filter(is_model() & ~is_view())
        .select("dataset_id")
        .join(upstream_counts, "dataset_id", "left")
        .join(active_builds.withColumn("in_progress", lit(True)), "dataset_id", "left")
        .fillna({"upstream_count": 0, "updated_count": 0, "in_progress": False})
        .withColumn("ready", all_updated & ~col("in_progress"))
    )


def refresh_requests(
    catalog: DataFrame, stored_upstreams: DataFrame, updates: DataFrame, now: datetime
) -> DataFrame:
    """Flag whether each model's refresh policy requests a rebuild at ``now``.

    A view is requested if it is missing or its code has changed. Any other model is requested if it
    has not run since its last tick and all materialized upstreams updated in its lookback window.
    """
    models = with_policies(catalog.filter(is_model()))
    dependencies = adaptive_skew_join(
        _with_upstream_times(stored_upstreams, updates, now),
        models.select("dataset_id", "lookback_minutes"),
        ["dataset_id"],
    )

    def not_updated_since_tick(time_col: str, period_col: str) -> Column:
        return col(time_col).isNull() | (
            col(time_col) < floor_to_tick(timestamp_ntz_literal(now), col(period_col))
        )

    pending_upstreams = dependencies.filter(
        not_updated_since_tick("upstream_at", "lookback_minutes")
    )
    pending_upstreams = pending_upstreams.groupBy("dataset_id").agg(
        count("*").alias("waiting")
    )
    tick_passed = not_updated_since_tick("last_updated_at", "tick_minutes")
    is_requested = when(is_view(), _view_refresh_reason().isNotNull())
    is_requested = is_requested.otherwise(tick_passed & col("waiting").isNull())
    return (
        models.join(_last_builds(updates, now), "dataset_id", "left")
        .join(pending_upstreams, "dataset_id", "left")
        .select(
            "dataset_id",
            "policy",
            when(~is_view(), tick_passed).alias("tick_passed"),
            when(~is_view(), zeroifnull("waiting")).alias("waiting_upstreams"),
            is_requested.alias("requested"),
        )
    )


def first_updates(
    updates: DataFrame, period_minutes: Column | int, *extra_keys: str
) -> DataFrame:
    """Return each dataset's earliest ``updated_at`` per period, keyed by the period's ``tick``."""
    tick = floor_to_tick(col("updated_at"), period_minutes).alias("tick")
    by_period = updates.groupBy("dataset_id", tick, *extra_keys)
    return by_period.agg(F.min("updated_at").alias("updated_at"))


def readiness_by_tick(upstreams: DataFrame, updates: DataFrame) -> DataFrame:
    """Flag whether all upstreams updated, per dataset and ten-minute period in which any did."""
    arrivals = first_updates(updates, READINESS_MINUTES)
    return _compute_readiness(upstreams, arrivals, ["upstream_id"])


def lookback_upstreams(catalog: DataFrame, stored_upstreams: DataFrame) -> DataFrame:
    """Return the materialized upstreams and ``lookback_minutes`` of each model with a lookback."""
    lookbacks = with_policies(catalog).select("dataset_id", "lookback_minutes").dropna()
    dependencies = stored_upstreams.select("dataset_id", "upstream_id")
    return adaptive_skew_join(dependencies, lookbacks, ["dataset_id"])


def refresh_triggers(dependencies: DataFrame, first_per_minute: DataFrame) -> DataFrame:
    """Return the periods in which all upstreams updated, per :func:`lookback_upstreams` model."""
    upstream_lookbacks = dependencies.select(
        col("upstream_id").alias("dataset_id"), "lookback_minutes"
    ).distinct()
    upstream_updates = first_per_minute.join(upstream_lookbacks, "dataset_id")
    arrivals = first_updates(
        upstream_updates, col("lookback_minutes"), "lookback_minutes"
    )
    readiness = _compute_readiness(
        dependencies, arrivals, ["upstream_id", "lookback_minutes"]
    )
    return readiness.filter("ready").select(
        "dataset_id", "tick", "upstream_count", "ready_at"
    )


def _compute_readiness(
    upstreams: DataFrame, arrivals: DataFrame, join_keys: list[str]
) -> DataFrame:
    arrivals = arrivals.withColumnRenamed("dataset_id", "upstream_id")
    upstream_counts = upstreams.groupBy("dataset_id").agg(
        count("*").alias("upstream_count")
    )
    is_ready = col("updated_count") == col("upstream_count")
    upstreams_with_counts = adaptive_skew_join(
        upstreams, upstream_counts, ["dataset_id"]
    )
    return (
        salted_join(
            find_hot_keys(upstreams, join_keys),
            upstreams_with_counts,
            arrivals,
            join_keys,
            deal_by="dataset_id",
        )
        .groupBy("dataset_id", "tick", "upstream_count")
        .agg(
            count("*").alias("updated_count"), F.max("updated_at").alias("last_arrival")
        )
        .select(
            "dataset_id",
            "tick",
            "upstream_count",
            "updated_count",
            is_ready.alias("ready"),
            when(is_ready, col("last_arrival")).alias("ready_at"),
        )
    )


def _last_builds(updates: DataFrame, now: datetime) -> DataFrame:
    last_version = max_by("code_version", struct("updated_at", "update_id"))
    return (
        updates.filter(col("updated_at") <= timestamp_ntz_literal(now))
        .groupBy("dataset_id")
        .agg(
            F.max("updated_at").alias("last_updated_at"),
            last_version.alias("built_version"),
        )
    )


def _with_upstream_times(
    upstreams: DataFrame, updates: DataFrame, now: datetime
) -> DataFrame:
    builds = _last_builds(updates, now).select("dataset_id", "last_updated_at")
    upstream_times = builds.toDF("upstream_id", "upstream_at")
    return adaptive_skew_join(upstreams, upstream_times, ["upstream_id"], "left")


def _view_refresh_reason() -> Column:
    code_changed = col("code_version") != col("built_version")
    return when(col("last_updated_at").isNull(), "missing").when(
        code_changed, "code_changed"
    )
