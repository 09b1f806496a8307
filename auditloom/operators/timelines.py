"""Skew-tolerant running aggregates per key, ordered by event time.

Step numbers, the previous event, the next success and cumulative counts are all running sums, minimums or maximums.
A plain window processes each key in a single task. Here a hot key's timeline is split into slices that run in
parallel, each starting from a seed row that aggregates the preceding slices. Slices span one minute. If a slice is
still too large, as in a retry storm, the hot rows are range-partitioned instead, at the cost of two extra passes.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditloom.functions.columns import ColumnOrName
from auditloom.functions.measures import count_as
from auditloom.functions.times import time_slot
from auditloom.operators.skew import HotKeys, find_hot_keys
from auditloom.sources.workspace import Scratch, materialize

SLICE_SECONDS = 60


class RunningAggregate(NamedTuple):
    """A cumulative aggregate of ``value``. Must be able to merge partial results: ``F.sum``, ``F.min`` or ``F.max``."""

    aggregate: Callable[[ColumnOrName], Column]
    value: Column


def running_row_number() -> RunningAggregate:
    """Return a running aggregate that numbers each key's rows starting at 1."""
    return RunningAggregate(F.sum, F.lit(1))


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    ties: Sequence[ColumnOrName] = (),
    backwards: bool = False,
    include_current: bool = True,
    hot: HotKeys | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per entry in ``aggregates``, partitioned by ``keys`` and ordered by ``event_time``.

    Args:
        rows: DataFrame with the ``keys`` columns and a non-null ``event_time``. Null keys are grouped together.
        ties: tie-breaker columns for rows with the same timestamp.
        backwards: sort by time descending, so that the aggregates look ahead in time.
        include_current: whether the window frame includes the current row. An empty frame yields null.
        hot: precomputed hot keys of ``rows``, if available.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    values_df = rows.withColumns(
        {name: spec.value for name, spec in aggregates.items()}
    )
    order_by = [
        (
            F.desc_nulls_first("event_time")
            if backwards
            else F.asc_nulls_first("event_time")
        ),
        *ties,
    ]
    if not hot:
        return _apply_running_window(
            values_df, keys, order_by, aggregates, include_current
        )

    minute = time_slot("event_time", SLICE_SECONDS)
    sliced_df = values_df.withColumn(
        "_slice", F.when(hot.includes(keys), -minute if backwards else minute)
    )
    totals_df = materialize(_slice_totals(sliced_df, keys, aggregates), "slices")
    if not totals_df.filter(F.col("_rows") > hot.row_limit).isEmpty():
        sliced_df = _slice_by_rank(
            sliced_df, [*keys, *order_by], sum(hot.parts_by_bucket.values())
        )
        totals_df = _slice_totals(sliced_df, keys, aggregates)
    seeds_df = _apply_running_window(
        totals_df.drop("_rows"), keys, ["_slice"], aggregates, include_current=False
    )
    # Seed rows have a null event_time, so they sort first in their slice and can be filtered out afterwards.
    seeded_df = sliced_df.unionByName(seeds_df, allowMissingColumns=True)
    cumulative_df = _apply_running_window(
        seeded_df, [*keys, "_slice"], order_by, aggregates, include_current
    )
    return cumulative_df.filter(F.isnotnull("event_time")).drop("_slice")


def _apply_running_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: Mapping[str, RunningAggregate],
    include_current: bool,
) -> DataFrame:
    frame_end = Window.currentRow if include_current else -1
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return rows.withColumns(
        {name: spec.aggregate(name).over(window) for name, spec in aggregates.items()}
    )


def _slice_totals(
    sliced_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    agg_exprs = [spec.aggregate(name).alias(name) for name, spec in aggregates.items()]
    return (
        sliced_df.filter(F.isnotnull("_slice"))
        .groupBy(*keys, "_slice")
        .agg(count_as("_rows"), *agg_exprs)
    )


def _slice_by_rank(
    sliced_df: DataFrame, order_by: Sequence[ColumnOrName], num_slices: int
) -> DataFrame:
    """Range-partition the hot keys' rows into slices of roughly equal size, even if all timestamps are equal.

    Row IDs and sampled range boundaries are non-deterministic, so both steps are materialized.
    """
    is_hot = F.isnotnull("_slice")
    with Scratch(sliced_df.sparkSession, "burst") as scratch:
        hot_df = scratch.materialize(
            sliced_df.filter(is_hot).withColumn("_row", F.monotonically_increasing_id())
        )
        resliced_df = hot_df.repartitionByRange(
            num_slices, *order_by, "_row"
        ).withColumn("_slice", F.spark_partition_id())
        return sliced_df.filter(~is_hot).unionByName(
            materialize(resliced_df.drop("_row"), "runs")
        )
