"""Time filters that enable date partition pruning and row group skipping."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    timestamp_literal,
    time_slot,
    utc_date,
)
from auditloom.sources.tables import DATE_COLUMN

MAX_RANGES = 16
MAX_HOURS = 10_000
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

# Inclusive (start, end) bounds in microseconds since the epoch.
Range = tuple[int, int]


def filter_after(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return events strictly after ``cutoff``."""
    start = timestamp_literal(cutoff)
    return _filter_with_pruning(
        events, F.col("event_time") > start, F.col(DATE_COLUMN) >= utc_date(start)
    )


def filter_since(events: DataFrame, start: Column) -> DataFrame:
    """Return events at or after ``start``, which must be a constant or a scalar subquery."""
    return _filter_with_pruning(
        events, F.col("event_time") >= start, F.col(DATE_COLUMN) >= utc_date(start)
    )


def filter_date_range(events: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return events with a UTC date from ``first_day`` to ``last_day``, inclusive."""
    event_time = F.col("event_time")
    end = timestamp_literal(last_day + timedelta(days=1))
    return _filter_with_pruning(
        events,
        (event_time >= timestamp_literal(first_day)) & (event_time < end),
        F.col(DATE_COLUMN).between(first_day, last_day),
    )


def filter_latest_days(events: DataFrame, num_days: int) -> DataFrame:
    """Return events from the latest ``num_days`` UTC days with data, using the date partition column if present."""
    day = (
        F.unix_date(DATE_COLUMN)
        if DATE_COLUMN in events.columns
        else time_slot("event_time", SECONDS_PER_DAY)
    )
    days = events.select(day.alias("day")).distinct()
    latest_days = [
        row.day for row in days.orderBy(F.desc("day")).limit(num_days).collect()
    ]
    return filter_time_ranges(
        events,
        (
            [
                (
                    latest_days[-1] * MICROS_PER_DAY,
                    (latest_days[0] + 1) * MICROS_PER_DAY - 1,
                )
            ]
            if latest_days
            else []
        ),
    )


def filter_time_ranges(events: DataFrame, ranges: Sequence[Range]) -> DataFrame:
    """Return events that fall within any of the ranges."""
    if not ranges:
        return events.limit(0)
    # Building a predicate as a SQL string takes one JVM call instead of hundreds.
    time_predicates = (
        f"event_time between timestamp_micros({start}) and timestamp_micros({end})"
        for start, end in ranges
    )
    day_ranges = dict.fromkeys(
        (start // MICROS_PER_DAY, end // MICROS_PER_DAY) for start, end in ranges
    )
    partition_predicates = (
        f"{DATE_COLUMN} between date_from_unix_date({first}) and date_from_unix_date({last})"
        for first, last in day_ranges
    )
    return _filter_with_pruning(
        events,
        F.expr(" or ".join(time_predicates)),
        F.expr(" or ".join(partition_predicates)),
    )


def overlaps_day(ranges: Sequence[Range], day: str) -> bool:
    """Check whether any range may overlap a UTC day in ISO format. Return True for dates Python cannot parse."""
    try:
        epoch_day = (date.fromisoformat(day) - date(1970, 1, 1)).days
    except ValueError:
        return True
    return any(
        start // MICROS_PER_DAY <= epoch_day <= end // MICROS_PER_DAY
        for start, end in ranges
    )


def find_covering_ranges(events: DataFrame) -> list[Range]:
    """Find a small set of ranges covering all event times, using a job that returns one row per hour.

    Filtering on these ranges makes the cost of matching a batch against a store scale with the time the batch covers
    rather than the store's size, even when some data arrives days late. A batch with more than ``MAX_HOURS`` distinct
    hours falls back to a single range.
    """
    return summarize_hours(events)[0]


def summarize_hours(
    events: DataFrame, *aggregates: Column
) -> tuple[list[Range], list[tuple]]:
    """Compute the ``find_covering_ranges`` result and per-hour ``aggregates`` in the same job.

    Falls back to a single global aggregation when there are more than ``MAX_HOURS`` distinct hours.
    """
    event_micros = F.unix_micros("event_time")
    agg_exprs = (F.min(event_micros), F.max(event_micros), *aggregates)
    per_hour = (
        events.groupBy(time_slot("event_time", SECONDS_PER_HOUR).alias("hour"))
        .agg(*agg_exprs)
        .drop("hour")
    )
    rows = per_hour.take(MAX_HOURS + 1)
    if len(rows) > MAX_HOURS:
        rows = events.agg(*agg_exprs).collect()
    ranges = sorted((start, end) for start, end, *_ in rows if start is not None)
    return coalesce_ranges(ranges, MAX_RANGES), [row[2:] for row in rows]


def expand_to_hours(ranges: Sequence[Range]) -> list[Range]:
    """Expand each range to whole-hour boundaries."""
    micros_per_hour = SECONDS_PER_HOUR * 1_000_000
    return [
        (
            start // micros_per_hour * micros_per_hour,
            (end // micros_per_hour + 1) * micros_per_hour - 1,
        )
        for start, end in ranges
    ]


def coalesce_ranges(ranges: Sequence[Range], limit: int) -> list[Range]:
    """Merge ranges sorted in ascending order into at most ``limit`` ranges, preserving the largest gaps."""
    if not ranges:
        return []
    indices_by_gap = sorted(
        range(1, len(ranges)),
        key=lambda i: ranges[i][0] - ranges[i - 1][1],
        reverse=True,
    )
    split_indices = sorted(indices_by_gap[: limit - 1])
    return [
        (ranges[first][0], ranges[stop - 1][1])
        for first, stop in zip([0, *split_indices], [*split_indices, len(ranges)])
    ]


def _filter_with_pruning(
    events: DataFrame, time_predicate: Column, partition_predicate: Column
) -> DataFrame:
    """Apply the time predicate, plus the partition predicate if the date partition column is present.

    Spark cannot prune date partitions from a timestamp predicate alone.
    """
    return events.filter(
        time_predicate & partition_predicate
        if DATE_COLUMN in events.columns
        else time_predicate
    )
