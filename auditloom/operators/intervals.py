"""Range joins between events and time intervals. Timestamps are compared in whole seconds.

Joining on the key alone would compare every interval of a hot key with all of its events in a single task. Adding a
time bin to the join key distributes that work across tasks and compares each interval only with nearby events. Bursts
within a single bin are handled by salting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.functions.columns import all_not_null
from auditloom.operators.skew import salted_join
from auditloom.sources.workspace import materialize

BIN_SECONDS = 16
BINS_PER_BLOCK = 256
MAX_EXPLODED_BINS = 16

# Hot keys cannot be detected in advance on a stream, so every key is salted into this many buckets.
STREAM_SALTS = 8


def join_band(
    anchors: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    anchor_time: str,
    min_offset: int,
    max_offset: int,
) -> DataFrame:
    """Join each anchor to events with the same key from ``min_offset`` to ``max_offset`` seconds after it, inclusive.

    The DataFrames must share only the ``keys`` columns, and null keys never match. Either input may be streaming.
    """
    start = _epoch_seconds(anchor_time) + min_offset
    end = _epoch_seconds(anchor_time) + max_offset
    width = max(max_offset - min_offset, 1)
    return _join_on_bins(
        anchors.withColumn("_slot", _explode_bins(start, end, width)),
        events,
        keys,
        start,
        end,
        width,
    )


def join_intervals(
    intervals: DataFrame, events: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Join each interval to events with the same key from ``start`` to ``end``, inclusive.

    The DataFrames must share only the ``keys`` columns, and null keys never match. Intervals may span seconds or months.
    Short intervals are exploded into every bin they overlap, and long ones only into bins where their key has events,
    so the cost scales with the output size rather than the interval length.

    Pass materialized intervals: once their size is known, a small set can be broadcast to avoid shuffling the events.
    """
    start_seconds = _epoch_seconds(start)
    end_seconds = _epoch_seconds(end)
    is_short = end_seconds - start_seconds < MAX_EXPLODED_BINS * BIN_SECONDS
    binned_intervals = intervals.filter(is_short).withColumn(
        "_slot", _explode_bins(start_seconds, end_seconds, BIN_SECONDS)
    )
    long_intervals = intervals.filter(~is_short).withColumn(
        "_block",
        _explode_bins(start_seconds, end_seconds, BIN_SECONDS * BINS_PER_BLOCK),
    )
    if not long_intervals.isEmpty():
        nonempty_bins = (
            events.select(
                *keys,
                _bin_index(_epoch_seconds("event_time"), BIN_SECONDS).alias("_slot")
            )
            .withColumn("_block", _bin_index(F.col("_slot"), BINS_PER_BLOCK))
            .distinct()
            .join(long_intervals, [*keys, "_block"], "left_semi")
        )
        in_interval = F.col("_slot").between(
            _bin_index(start_seconds, BIN_SECONDS), _bin_index(end_seconds, BIN_SECONDS)
        )
        long_intervals = (
            long_intervals.join(nonempty_bins, [*keys, "_block"])
            .filter(in_interval)
            .drop("_block")
        )
        binned_intervals = materialize(
            binned_intervals.unionByName(long_intervals), "intervals"
        )
    return _join_on_bins(
        binned_intervals, events, keys, start_seconds, end_seconds, BIN_SECONDS
    )


def _epoch_seconds(timestamp: str) -> Column:
    return F.unix_seconds(timestamp)


def _bin_index(position: Column, width: int) -> Column:
    return F.floor(position / width)


def _explode_bins(start: Column, end: Column, width: int) -> Column:
    return F.explode(
        F.when(
            start <= end, F.sequence(_bin_index(start, width), _bin_index(end, width))
        )
    )


def _join_on_bins(
    binned_intervals: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    width: int,
) -> DataFrame:
    event_seconds = _epoch_seconds("event_time")
    binned_intervals = binned_intervals.filter(all_not_null(*keys))
    join_keys = [*keys, "_slot"]
    events, salt_columns = events.withColumn(
        "_slot", _bin_index(event_seconds, width)
    ), _tiebreak_columns(events)
    if binned_intervals.isStreaming or events.isStreaming:
        salted_events = events.withColumn(
            "_salt", F.pmod(F.hash(*salt_columns), F.lit(STREAM_SALTS))
        )
        replicated_intervals = binned_intervals.withColumn(
            "_salt", F.explode(F.lit(list(range(STREAM_SALTS))))
        )
        joined = replicated_intervals.join(salted_events, [*join_keys, "_salt"]).drop(
            "_salt"
        )
    else:
        joined = salted_join(events, binned_intervals, join_keys, salt_by=salt_columns)
    return joined.filter((event_seconds >= start) & (event_seconds <= end)).drop(
        "_slot"
    )


def _tiebreak_columns(events: DataFrame) -> list[str]:
    """Return the columns that distinguish events within the same second."""
    return ["event_id"] if "event_id" in events.columns else events.columns
