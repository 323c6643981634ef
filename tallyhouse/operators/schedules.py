"""Dataset selection and schedule audits for scheduled jobs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    ltrim,
    posexplode,
    sequence,
    split,
    transform,
    zeroifnull,
)

from tallyhouse.functions.columns import prevent_filter_pushdown
from tallyhouse.functions.cron import (
    cadence,
    latest_schedule_tick,
    schedule_cycle_ticks,
)
from tallyhouse.functions.times import (
    minute_number,
    minute_number_to_timestamp,
    timestamp_ntz_literal,
)
from tallyhouse.operators.joins import (
    adaptive_skew_join,
    repartition_for_fanout,
    union_all,
)
from tallyhouse.operators.lineage import upstreams_of
from tallyhouse.operators.policies import materialization
from tallyhouse.sources.scratch import materialize

_NAME = r"[A-Za-z0-9_/]++"
_TERM = rf'(?:\+?key:"{_NAME}"|tag:(?:materialization=)?{_NAME})'
_SELECTION = rf"^{_TERM}(?: or {_TERM})*+(?: - {_TERM})*+\z"


def unsupported_schedules(jobs: DataFrame) -> DataFrame:
    """Return jobs whose cron expression is not a supported fixed-interval schedule."""
    return jobs.filter(cadence(col("cron_schedule")).isNull())


def malformed_selections(jobs: DataFrame) -> DataFrame:
    """Return jobs with invalid selection syntax.

    A valid selection has terms joined by ``or``, followed by optional ``-`` exclusions.
    """
    return jobs.filter(~_is_well_formed())


def selected_datasets(
    jobs: DataFrame, catalog: DataFrame, edges: DataFrame
) -> DataFrame:
    """Resolve each well-formed job selection to the datasets it builds.

    A term is ``key:"K"``, ``tag:X`` or ``tag:materialization=V`` within the job's project, and
    ``+key:"K"`` adds all upstreams in any project. The catalog is exploded to one row per dataset
    and matching term, so selections can be resolved with an equi-join.
    """
    parts = posexplode(split("selection", " - ")).alias("part_number", "part")
    job_terms = (
        jobs.filter(_is_well_formed())
        .select("job_id", "project_id", parts)
        .withColumn("written", explode(split("part", " or ")))
        .select(
            "job_id",
            "project_id",
            ltrim("written", lit("+")).alias("term"),
            col("written").startswith("+").alias("with_upstreams"),
            (col("part_number") > 0).alias("taken_away"),
        )
    )
    dataset_terms = catalog.select(
        "dataset_id", "project_id", explode(_matching_terms()).alias("term")
    )
    matches = materialize(
        adaptive_skew_join(dataset_terms, job_terms, ["project_id", "term"]).drop(
            "term"
        )
    )

    roots = matches.filter("with_upstreams")
    upstreams = upstreams_of(roots.select("dataset_id").distinct(), edges)
    upstream_matches = adaptive_skew_join(roots, upstreams, ["dataset_id"])
    selected = (
        union_all(
            [matches, upstream_matches.withColumn("dataset_id", col("upstream_id"))]
        )
        .groupBy("job_id", "dataset_id")
        .agg(bool_or("taken_away").alias("taken_away"))
        .filter(~col("taken_away"))
    )
    selected_with_keys = adaptive_skew_join(
        selected, catalog.select("dataset_id", "dataset_key"), ["dataset_id"]
    )
    return selected_with_keys.select("job_id", "dataset_id", "dataset_key")


def audit_ticks(
    jobs: DataFrame, steps: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Count the runs started per job and tick, and flag ticks with an earlier run still active.

    Runs are pre-aggregated by job and minute, so the window that tracks the running maximum end
    time processes at most one row per job and minute.
    """
    schedule = col("cadence")
    start_time = timestamp_ntz_literal(since)
    end_time = timestamp_ntz_literal(until)
    scheduled_jobs = jobs.select(
        "job_id",
        prevent_filter_pushdown(cadence(col("cron_schedule"))).alias("cadence"),
    ).filter(schedule.isNotNull())

    max_timestamp = timestamp_ntz_literal(datetime.max)
    run_starts = (
        steps.filter(col("job_id").isNotNull())
        .groupBy("job_id", "run_id")
        .agg(
            F.min("started_at").alias("start"),
            F.max(coalesce("ended_at", max_timestamp)).alias("end"),
        )
        .filter(col("start").isNotNull())
        .groupBy("job_id", minute_number(col("start")).alias("minute"))
        .agg(count("*").alias("runs"), F.max("end").alias("end"))
        .join(scheduled_jobs, "job_id")
        .select(
            "job_id",
            latest_schedule_tick(col("minute"), schedule).alias("minute"),
            "runs",
            "end",
        )
    )

    tick = col("tick")
    preceding_window = (
        Window.partitionBy("job_id")
        .orderBy(tick)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    still_running = coalesce(F.max("end").over(preceding_window) > tick, lit(False))
    return (
        union_all(
            [
                run_starts,
                _generate_ticks(
                    scheduled_jobs, minute_number(start_time), minute_number(end_time)
                ),
            ]
        )
        .repartition("job_id")
        .groupBy("job_id", minute_number_to_timestamp(col("minute")).alias("tick"))
        .agg(zeroifnull(F.sum("runs")).alias("runs_started"), F.max("end").alias("end"))
        .select("job_id", tick, "runs_started", still_running.alias("still_running"))
        .filter(tick.between(start_time, end_time))
    )


def _generate_ticks(
    scheduled_jobs: DataFrame, start_minute: Column, end_minute: Column
) -> DataFrame:
    """Generate each job's tick minutes for every hourly or daily cycle overlapping the range."""
    schedule = col("cadence")
    first_tick = start_minute - start_minute % schedule["cycle"] + schedule["offset"]
    cycles = sequence(first_tick, greatest(first_tick, end_minute), schedule["cycle"])
    return (
        repartition_for_fanout(scheduled_jobs, "job_id")
        .withColumn("cycle_start", explode(cycles))
        .select(
            "job_id",
            explode(schedule_cycle_ticks(col("cycle_start"), schedule)).alias("minute"),
        )
    )


def _is_well_formed() -> Column:
    return col("selection").rlike(_SELECTION)


def _matching_terms() -> Column:
    """Return the selection terms that match a catalog row.

    Tags containing ``=`` are excluded so they cannot collide with ``materialization=V``.
    """
    plain_tags = F.filter(coalesce("tags", array()), lambda tag: ~tag.contains("="))
    builtin_terms = array(
        concat(lit('key:"'), "dataset_key", lit('"')),
        concat(lit("tag:materialization="), materialization()),
    )
    return array_union(
        builtin_terms, transform(plain_tags, lambda tag: concat(lit("tag:"), tag))
    )
