"""Streaming queries over the dataset update log, each of which maintains a target ``table``."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators import freshness, lineage
from tallyhouse.operators.joins import filter_by_keys
from tallyhouse.operators.narrowing import BatchTimeFilter
from tallyhouse.operators.policies import REFRESH_TIMINGS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.versions import Batch
from tallyhouse.sources.warehouse import Table
from tallyhouse.streaming.feed import StreamSource

_MAX_LOOKBACK_MINUTES = max(
    timing.lookback_minutes for timing in REFRESH_TIMINGS.values()
)


def keep_latest_updates(feed: StreamSource, table: Table) -> StreamingQuery:
    """Maintain the latest update for each dataset, using one state row per dataset."""
    latest_df = freshness.latest_updates(feed.read("dataset_updates"))
    return feed.upsert_into(table, latest_df, ["dataset_id"])


def keep_refresh_triggers(feed: StreamSource, table: Table) -> StreamingQuery:
    """Maintain one trigger per model and lookback window in which all its stored upstreams updated.

    Lineage is resolved once, at startup. A state table stores each dataset's first update per
    minute and is used to re-evaluate the windows around each micro-batch for the affected models.
    """
    catalog_df = feed.read_fixed("dataset_catalog")
    stored_upstreams_df = lineage.stored_upstreams(
        catalog_df, feed.read_fixed("dataset_edges")
    )
    dependencies_df = materialize(
        freshness.lookback_upstreams(catalog_df, stored_upstreams_df)
    )
    state_table = feed.warehouse.table(
        "live_state.first_updates", clustered_by=["updated_at"]
    )

    def upsert_triggers(updates_df: DataFrame, batch: Batch) -> None:
        state_table.append(
            freshness.first_updates(updates_df, 1).drop("tick"), batch=batch
        )
        if table.exists():
            triggers_df = _triggers_near_updates(
                updates_df, dependencies_df, state_table.read()
            )
        else:
            triggers_df = freshness.refresh_triggers(
                dependencies_df, state_table.read()
            )
        table.upsert(triggers_df, ["dataset_id", "tick"], batch=batch)

    stream_df = feed.read("dataset_updates").select("dataset_id", "updated_at")
    return feed.apply_to(table, stream_df, upsert_triggers)


def _triggers_near_updates(
    updates_df: DataFrame, dependencies_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Compute triggers near the update timestamps for models that depend on an updated dataset."""
    time_filter = BatchTimeFilter(updates_df, "updated_at")
    updated_ids_df = updates_df.select("dataset_id").distinct().toDF("upstream_id")
    affected_df = filter_by_keys(
        dependencies_df,
        filter_by_keys(dependencies_df, updated_ids_df).select("dataset_id").distinct(),
    )
    # Use twice the tick margin so that each tick's lookback window is fully covered.
    nearby_df = history_df.filter(
        time_filter.near("updated_at", within_minutes=2 * _MAX_LOOKBACK_MINUTES)
    )
    triggers_df = freshness.refresh_triggers(affected_df, nearby_df)
    return triggers_df.filter(
        time_filter.near("tick", within_minutes=_MAX_LOOKBACK_MINUTES)
    )
