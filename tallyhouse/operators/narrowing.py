"""Filters that prune a stored table to the rows a batch of changes can affect."""

from collections.abc import Callable
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions.times import (
    MINUTES_PER_HOUR,
    calendar_day,
    minute_number,
    minute_interval,
    timestamp_ntz_literal,
    floor_to_tick_minute,
)
from tallyhouse.operators.joins import filter_by_keys

RowFilter = Callable[[DataFrame], DataFrame]

# Maximum ranges per filter. Beyond this the closest ranges are merged, which only reads more rows.
_MAX_TIME_RANGES = 32
_ID_BUCKETS = 4096


def whole(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged (the no-op row filter)."""
    return rows


def on_dates_of(batch: DataFrame, key: str) -> RowFilter:
    """Build a predicate-only filter for the dates in the batch's ``key`` column, including null."""
    dates = {day for (day,) in batch.select(key).distinct().collect()}
    key_col = col(key)
    non_null_dates = sorted(dates - {None})
    date_ranges = _coalesce_ranges([(day, day) for day in non_null_dates])
    predicates = [
        key_col.between(calendar_day(first), calendar_day(last))
        for first, last in date_ranges
    ]
    in_batch = reduce(or_, predicates, lit(False)) & key_col.cast("string").isin(
        list(map(str, non_null_dates))
    )
    return lambda rows: rows.filter(
        in_batch | key_col.isNull() if None in dates else in_batch
    )


def touched_by(batch: DataFrame, key: str) -> RowFilter:
    """Build a filter for the ids in the batch's ``key`` column, including null.

    Range predicates on the ids are pushed down to the Parquet scan, which skips data between them.
    """
    ids, key_col = batch.select(key), col(key)
    min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    bucket = expr(f"{key} DIV {((max_id or 0) - (min_id or 0)) // _ID_BUCKETS + 1}")
    predicates = [
        key_col.between(first, last) for first, last in _stretches(ids, key, bucket)
    ]
    return lambda rows: filter_by_keys(
        rows.filter(reduce(or_, predicates, key_col.isNull())), ids.distinct()
    )


class BatchTimeFilter:
    """Builds Parquet pushdown predicates for the hours in which a batch has rows.

    Event tables are sorted by time, so these predicates skip most of the data in their files.
    """

    def __init__(self, batch: DataFrame, time_col: str):
        hour = floor_to_tick_minute(minute_number(col(time_col)), MINUTES_PER_HOUR)
        self._stretches = _stretches(batch, time_col, hour)

    def near(
        self, start_col: str, end_col: str | None = None, within_minutes: int = 0
    ) -> Column:
        """Check whether a row's time or interval is within ``within_minutes`` of a batch range."""
        margin = minute_interval(within_minutes)
        start_time = col(start_col)
        end_time = col(end_col or start_col)
        predicates = [
            (end_time >= timestamp_ntz_literal(first) - margin)
            & (start_time <= timestamp_ntz_literal(last) + margin)
            for first, last in self._stretches
        ]
        return reduce(or_, predicates, lit(False))


def _stretches(rows: DataFrame, column: str, bucket: Column) -> list[tuple]:
    """Return inclusive ranges that cover a column's values and exclude its largest gaps."""
    bucket_bounds = rows.groupBy(bucket).agg(F.min(column), F.max(column)).dropna()
    return _coalesce_ranges(
        sorted((first, last) for _, first, last in bucket_bounds.collect())
    )


def _coalesce_ranges(ranges: list[tuple]) -> list[tuple]:
    gaps = {i: ranges[i][0] - ranges[i - 1][1] for i in range(1, len(ranges))}
    split_indices = sorted(
        {0, *nlargest(_MAX_TIME_RANGES - 1, gaps, key=gaps.get), len(ranges)}
    )
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(split_indices)
    ]
