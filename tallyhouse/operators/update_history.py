"""Historical metrics derived from the dataset update and build step logs.

The logs are skewed because many projects update the same few shared datasets, so these operators
avoid sorting a dataset's full history in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lit,
    max_by,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.cron import cadence, latest_schedule_tick
from tallyhouse.functions.times import minute_number, minute_number_to_timestamp
from tallyhouse.operators.joins import adaptive_skew_join, union_all
from tallyhouse.operators.ordered import with_lagged_values, with_preceding_sum
from tallyhouse.sources.scratch import materialize

# Cron schedules used by policies and scheduled jobs.
CADENCES = (
    "* * * * *",
    "*/2 * * * *",
    "*/5 * * * *",
    "*/10 * * * *",
    "0 * * * *",
    "0 6 * * *",
)

RECENT_BUILDS = 5
ANOMALY_FACTOR = 2

_LOG_ORDER = ["updated_at", "update_id"]


def load_per_tick(updates: DataFrame) -> DataFrame:
    """Return the update count and exact distinct dataset count per tick of each cadence.

    A dataset is counted only at its first active minute in each tick interval. This replaces six
    distinct counts with one ordered pass over each dataset's active minutes.
    """
    minute = col("minute")
    updates_by_minute = updates.groupBy(
        "dataset_id", minute_number(col("updated_at")).alias("minute")
    )
    previous_minute = F.lag(minute).over(
        Window.partitionBy("dataset_id").orderBy(minute)
    )
    schedules = [
        struct(lit(cron).alias("cron_schedule"), cadence(lit(cron)).alias("cadence"))
        for cron in CADENCES
    ]
    is_first_in_tick = coalesce(col("minute_before") < col("tick"), lit(True))
    return (
        updates_by_minute.count()
        .withColumn("minute_before", previous_minute)
        .select("*", inline(array(*schedules)))
        .withColumn("tick", latest_schedule_tick(minute, col("cadence")))
        .groupBy("cron_schedule", "tick")
        .agg(
            F.sum("count").alias("update_count"),
            count_if(is_first_in_tick).alias("dataset_count"),
        )
        .withColumn("tick", minute_number_to_timestamp(col("tick")))
    )


def code_version_changes(updates: DataFrame) -> DataFrame:
    """Return updates that change the code version, flagging earlier versions as rollbacks."""
    versioned = updates.select("dataset_id", *_LOG_ORDER, "code_version")
    versioned = versioned.filter(col("code_version").isNotNull())
    transitions = materialize(
        with_lagged_values(
            versioned, ["dataset_id"], _LOG_ORDER, "code_version", 1, "before"
        )
        .select(*versioned.columns, col("before")[0].alias("old_version"))
        .filter(~col("old_version").eqNullSafe(col("code_version")))
    )
    first_occurrences = transitions.groupBy("dataset_id", "code_version").agg(
        F.min(struct(*_LOG_ORDER))["update_id"].alias("debut_id")
    )
    changes = transitions.filter(col("old_version").isNotNull())
    is_first_occurrence = col("update_id") == col("debut_id")
    return changes.join(
        first_occurrences.select("debut_id"), is_first_occurrence, "left"
    ).select(
        "update_id",
        "dataset_id",
        "updated_at",
        "old_version",
        col("code_version").alias("new_version"),
        col("debut_id").isNull().alias("is_rollback"),
    )


def refresh_efficiency(upstreams: DataFrame, updates: DataFrame) -> DataFrame:
    """Return total and redundant rebuild counts and refresh lag per dataset with ``upstreams``.

    A rebuild consumes the upstream updates since the previous build, and its lag is the age of the
    oldest one. It is redundant if it consumes no updates and has no known code change.

    Each rebuild looks up only the first update of each upstream after the previous build. A running
    count serves as the join key, which avoids replicating an upstream's history for each consumer.
    """
    updated_at = col("updated_at")
    previous_built_at = col("before.updated_at")
    latest_version = max_by("code_version", "update_id").alias("code_version")
    builds = materialize(updates.groupBy("dataset_id", updated_at).agg(latest_version))
    build_records = builds.withColumn("build", struct(updated_at, "code_version"))
    rebuilds = (
        with_lagged_values(
            build_records, ["dataset_id"], ["updated_at"], "build", 1, "before"
        )
        .withColumn("before", col("before")[0])
        .filter(previous_built_at.isNotNull())
        .select(
            "dataset_id",
            updated_at.alias("built_at"),
            previous_built_at.alias("updated_at"),
            (col("code_version") != col("before.code_version")).alias("new_code"),
        )
    )
    edges = upstreams.select("dataset_id", "upstream_id")
    lookups = adaptive_skew_join(rebuilds, edges, ["dataset_id"]).withColumn(
        "updates", lit(0)
    )
    upstream_updates = builds.selectExpr(
        "dataset_id AS upstream_id", "updated_at", "1 AS updates"
    )
    # On timestamp ties, upstream updates sort before lookup rows because their dataset_id is null.
    sort_keys = ["updated_at", "dataset_id"]
    join_keys = ["upstream_id", "turn"]
    timeline = materialize(union_all([lookups, upstream_updates]))
    numbered = materialize(
        with_preceding_sum(timeline, ["upstream_id"], sort_keys, "updates", "turn")
    )
    next_updates = numbered.filter("updates = 1").select(
        *join_keys, updated_at.alias("next_at")
    )

    elapsed_seconds = (col("built_at") - F.min("next_at")).cast("decimal(24,6)")
    lag = col("lag")
    is_redundant = isnull("lag") & ~col("new_code").eqNullSafe(True)
    return (
        adaptive_skew_join(
            numbered.filter("updates = 0"), next_updates, join_keys, "left"
        )
        .groupBy("dataset_id", "built_at", "new_code")
        .agg(when(elapsed_seconds >= 0, elapsed_seconds).alias("lag"))
        .groupBy("dataset_id")
        .agg(
            F.count("*").alias("rebuilds"),
            count_if(is_redundant).alias("needless_rebuilds"),
            zeroifnull(F.sum(lag)).cast("double").alias("total_lag_seconds"),
            F.max(lag).cast("double").alias("max_lag_seconds"),
        )
    )


def row_count_anomalies(updates: DataFrame) -> DataFrame:
    """Return updates with a row count under half or over twice the median of the previous five."""
    row_counts = updates.select("update_id", "dataset_id", "updated_at", "row_count")
    row_counts = row_counts.filter(col("row_count").isNotNull())
    # Cast to decimal so the largest counts can be doubled without overflow or precision loss.
    count, median = (
        col(name).cast("decimal(20,0)") for name in ("row_count", "usual_count")
    )
    anomaly = when(count * ANOMALY_FACTOR < median, "drop")
    anomaly = anomaly.when(count > median * ANOMALY_FACTOR, "jump")
    return (
        with_lagged_values(
            row_counts, ["dataset_id"], _LOG_ORDER, "row_count", RECENT_BUILDS, "recent"
        )
        .filter(col("recent")[RECENT_BUILDS - 1].isNotNull())
        .withColumn("usual_count", sort_array("recent")[RECENT_BUILDS // 2])
        .select(*row_counts.columns, "usual_count", anomaly.alias("anomaly"))
        .filter(col("anomaly").isNotNull())
    )


def overlapping_builds(runs: DataFrame) -> DataFrame:
    """Return steps that overlap earlier steps of the same dataset, with the number still running.

    A sweep line (a running sum of +1 per start and -1 per end) avoids comparing steps pairwise.
    Ends sort before starts on timestamp ties. Steps with a non-positive duration never count as
    running.
    """
    start = col("started_at")
    end = col("ended_at")

    def build_event(timestamp: Column, is_start: bool, delta: Column) -> Column:
        return struct(
            timestamp.alias("at"),
            lit(is_start).alias("is_start"),
            delta.alias("change"),
        )

    start_event = build_event(start, True, when(end <= start, 0).otherwise(1))
    end_event = build_event(when(end > start, end), False, lit(-1))
    events = runs.select("dataset_id", "step_id", inline(array(start_event, end_event)))
    events = events.filter(col("at").isNotNull())
    sort_keys = ["at", "is_start", "step_id"]
    return (
        with_preceding_sum(events, ["dataset_id"], sort_keys, "change", "open_builds")
        .filter(col("is_start") & (col("open_builds") > 0))
        .select("step_id", "dataset_id", col("at").alias("started_at"), "open_builds")
    )


def build_health(runs: DataFrame) -> DataFrame:
    """Summarize build outcomes, durations and unfinished steps for each dataset.

    ``failures_since_success`` counts the failures that ended after the last success. Durations
    cover successful steps only, in whole seconds. ``open_since`` is the start time of the oldest
    unfinished step.
    """
    start = col("started_at")
    end = col("ended_at")
    status = col("status")
    succeeded, failed = (
        end.isNotNull() & (status == name) for name in ("SUCCESS", "FAILURE")
    )
    duration = when(succeeded & (end >= start), (end - start).cast("long"))
    dataset_stats = materialize(
        runs.groupBy("dataset_id").agg(
            count_if(succeeded).alias("successes"),
            count_if(failed).alias("failures"),
            F.max(when(succeeded, end)).alias("last_success_at"),
            try_divide(F.sum(duration), F.count(duration)).alias("mean_seconds"),
            F.max(duration).alias("longest_seconds"),
            count_if(end.isNull()).alias("open_steps"),
            F.min(when(end.isNull(), start)).alias("open_since"),
        )
    )
    last_success = col("last_success_at")
    failures = runs.filter(failed).select("dataset_id", end)
    failure_streaks = (
        adaptive_skew_join(
            failures, dataset_stats.select("dataset_id", last_success), ["dataset_id"]
        )
        .filter(last_success.isNull() | (end > last_success))
        .groupBy("dataset_id")
        .agg(F.count("*").alias("failures_since_success"))
    )
    return dataset_stats.join(failure_streaks, "dataset_id", "left").fillna(
        {"failures_since_success": 0}
    )
