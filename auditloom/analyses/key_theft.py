"""Detect indicators of access key compromise."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.functions.measures import (
    count_as,
    merge_first_last_seen,
    first_last_seen,
    sum_if,
)
from auditloom.functions.times import time_slot, utc_date
from auditloom.operators.skew import salted_join
from auditloom.sources.workspace import materialize

_KEY_IP_COLUMNS = ["access_key_id", "source_ip"]
_COUNT_COLUMNS = ("calls", "writes", "errors")


def stolen_key_signals(events: DataFrame, seconds: int = 3_600) -> DataFrame:
    """Return one row per access key and source IP, excluding the key's usual IP.

    A key's ``usual_ip`` is the IP with the most active days, with ties broken by earliest use, then lexicographically.
    ``concurrent_calls`` counts calls within ``seconds`` of a call from the usual IP, which an owner changing location
    would not explain. ``keys_at_address`` counts the keys for which this IP is unusual, to highlight IPs that use many
    other owners' keys. Service-invoked calls are excluded.
    """
    is_direct = (
        (F.col("access_key_id") != "")
        & (F.col("source_ip") != "")
        & F.isnull("invoked_by")
    )
    direct_calls = events.filter(is_direct).select(
        *_KEY_IP_COLUMNS, "event_id", "event_time", "read_only", "error_code"
    )
    call_counts = materialize(
        salted_join(
            direct_calls,
            _find_usual_ips(direct_calls),
            ["access_key_id"],
            salt_by=["event_id"],
        )
        .groupBy(*_KEY_IP_COLUMNS, "usual_ip", "event_time")
        .agg(
            count_as("calls"),
            F.count_if(~F.col("read_only")).alias("writes"),
            F.count("error_code").alias("errors"),
        )
        .withColumn("slot", time_slot("event_time", max(seconds, 1))),
        "key-uses",
    )
    is_usual_ip = F.col("source_ip") == F.col("usual_ip")
    epoch_seconds = F.unix_seconds("event_time")
    slot_coverage = _compute_slot_coverage(call_counts.filter(is_usual_ip), seconds)
    is_concurrent = (epoch_seconds <= F.col("covered_until")) | (
        epoch_seconds >= F.col("covered_from")
    )
    signals = materialize(
        salted_join(
            call_counts.filter(~is_usual_ip),
            slot_coverage,
            ["access_key_id", "slot"],
            "left",
            salt_by=["source_ip"],
        )
        .groupBy(*_KEY_IP_COLUMNS, "usual_ip")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            *first_last_seen(),
            sum_if(is_concurrent, "calls").alias("concurrent_calls"),
        ),
        "key-signals",
    )
    keys_per_ip = signals.groupBy("source_ip").agg(count_as("keys_at_address"))
    return salted_join(signals, keys_per_ip, ["source_ip"], salt_by=["access_key_id"])


def _find_usual_ips(calls: DataFrame) -> DataFrame:
    """Return the ``usual_ip`` of each access key used from more than one IP."""
    most_frequent_ip = F.min(F.struct(-F.col("days"), "first_seen", "source_ip"))[
        "source_ip"
    ]
    usual_ips = (
        calls.groupBy(*_KEY_IP_COLUMNS, utc_date("event_time"))
        .agg(*first_last_seen())
        .groupBy(_KEY_IP_COLUMNS)
        .agg(count_as("days"), *merge_first_last_seen())
        .groupBy("access_key_id")
        .agg(most_frequent_ip.alias("usual_ip"), count_as("addresses"))
    )
    return materialize(
        usual_ips.filter(F.col("addresses") > 1).drop("addresses"), "usual-addresses"
    )


def _compute_slot_coverage(usual_ip_calls: DataFrame, seconds: int) -> DataFrame:
    """Compute, per access key and time slot, the time ranges within ``seconds`` of a call from the usual IP.

    ``covered_until`` comes from calls in the current and previous slots, and ``covered_from`` from the next slot. Slots
    are ``seconds`` wide, so these two bounds classify every call in a slot without a pairwise join.
    """
    epoch_seconds = F.unix_seconds("event_time")
    slot_offset = F.col("step")
    return (
        usual_ip_calls.groupBy("access_key_id", "slot")
        .agg(
            (F.min(epoch_seconds) - seconds).alias("earliest"),
            (F.max(epoch_seconds) + seconds).alias("latest"),
        )
        .withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .groupBy("access_key_id", (F.col("slot") + slot_offset).alias("slot"))
        .agg(
            F.max(F.when(slot_offset >= 0, F.col("latest"))).alias("covered_until"),
            F.min(F.when(slot_offset < 0, F.col("earliest"))).alias("covered_from"),
        )
    )
