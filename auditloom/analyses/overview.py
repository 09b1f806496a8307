"""Summary statistics for an audit log: event volume, activity over time and caller types."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditloom.analyses.selection import filter_named_events
from auditloom.functions.classifiers import actor_class, has_identity_type
from auditloom.functions.columns import all_not_null
from auditloom.functions.measures import (
    count_as,
    merge_first_last_seen,
    percent,
    first_last_seen,
)
from auditloom.functions.text import concat_sorted
from auditloom.functions.times import utc_date, utc_hour
from auditloom.operators.calendars import hourly_calendar
from auditloom.operators.pruning import filter_latest_days, filter_date_range
from auditloom.operators.ranking import grand_total, top_n
from auditloom.sources.tables import DATE_COLUMN


def coverage_summary(events: DataFrame) -> DataFrame:
    """Return a single row with event, service and operation counts and the time range covered."""
    return (
        events.groupBy("event_source", "event_name")
        .agg(count_as("calls"), *first_last_seen())
        .agg(
            F.coalesce(F.sum("calls"), F.lit(0)).alias("total_events"),
            *merge_first_last_seen(),
            F.count_distinct("event_source").alias("services"),
            F.count_distinct("event_name").alias("operations"),
        )
        .withColumn(
            "days_covered", F.datediff(utc_date("last_seen"), utc_date("first_seen"))
        )
    )


def daily_pulse(events: DataFrame, days: int = 14) -> DataFrame:
    """Count events, services, callers, requests, reads and writes for each of the latest ``days`` dates with events."""
    is_read = F.col("read_only")
    recent_events = filter_latest_days(events, days).withColumn(
        DATE_COLUMN, utc_date("event_time")
    )
    count_conditions = {
        "total_events": F.lit(True),
        "read_calls": is_read,
        "write_calls": ~is_read,
    }
    call_stats = (
        recent_events.groupBy(DATE_COLUMN, "identity_id", "event_source")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .groupBy(DATE_COLUMN)
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            F.size(F.collect_set("event_source")).cast("long").alias("services"),
            F.count_distinct("identity_id").alias("callers"),
        )
    )
    request_stats = (
        recent_events.groupBy(DATE_COLUMN, "request_id")
        .agg(F.bool_or(~is_read).alias("writes"))
        .groupBy(DATE_COLUMN)
        .agg(
            F.count("request_id").alias("requests"),
            F.count_if(F.col("writes") & all_not_null("request_id")).alias(
                "write_requests"
            ),
        )
    )
    daily_stats = call_stats.join(request_stats, DATE_COLUMN).select(
        DATE_COLUMN,
        "total_events",
        "services",
        "callers",
        "requests",
        "read_calls",
        "write_calls",
        "write_requests",
    )
    return top_n(daily_stats, days, DATE_COLUMN).withColumn(
        "read_pct", percent("read_calls", "total_events")
    )


def daily_write_requests(events: DataFrame, days: int = 7) -> DataFrame:
    """Count distinct write requests for each of the latest ``days`` dates with events."""
    return daily_pulse(events, days).select(
        DATE_COLUMN, "total_events", "services", "callers", "write_requests"
    )


def autonomous_services(events: DataFrame, limit: int = 15) -> DataFrame:
    """Return the services that receive the most service-initiated calls, with the operations used."""
    service_stats = (
        filter_named_events(events)
        .filter(has_identity_type("AWSService") | all_not_null("invoked_by"))
        .groupBy("event_source", "event_name")
        .agg(count_as("calls"))
        .groupBy("event_source")
        .agg(
            F.sum("calls").alias("calls"),
            count_as("operations"),
            concat_sorted(F.collect_set("event_name"), ", ").alias("operation_list"),
        )
    )
    return top_n(service_stats, limit, "calls", "event_source")


def actor_share(events: DataFrame) -> DataFrame:
    """Compute the percentage of calls made by humans, applications and services."""
    class_counts = events.groupBy(actor_class().alias("actor_class")).agg(
        count_as("calls")
    )
    shares = class_counts.withColumn(
        "pct", percent("calls", grand_total(class_counts, "calls"))
    )
    return shares.orderBy(F.desc("calls"), "actor_class")


def calendar_activity(events: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return hourly call and write counts with calendar attributes, filling hours that have no events with 0."""
    hourly_counts = (
        filter_date_range(events, first_day, last_day)
        .groupBy(
            utc_date("event_time").alias("calendar_date"),
            utc_hour("event_time").alias("hour_of_day"),
        )
        .agg(count_as("calls"), F.count_if(~F.col("read_only")).alias("write_calls"))
    )
    calendar = hourly_calendar(events.sparkSession, first_day, last_day)
    return calendar.join(
        hourly_counts, ["calendar_date", "hour_of_day"], "left"
    ).fillna(0, ["calls", "write_calls"])


def daily_volume_anomalies(events: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Score each service's daily volume against its own median, in median absolute deviations.

    Days with no events for a service count as 0 calls. Days with no events in the entire log are treated as missing
    data and excluded. Each service's window partition holds one row per day, regardless of call volume.
    """
    daily_counts = events.groupBy(
        "event_source", utc_date("event_time").alias(DATE_COLUMN)
    ).agg(count_as("calls"))
    # The filter is always true, but referencing the count gives both branches the same plan, so the log is scanned once.
    active_days = (
        daily_counts.filter(F.col("calls") > 0).agg(F.collect_set(DATE_COLUMN)).scalar()
    )
    service_window = Window.partitionBy("event_source")
    deviation = F.col("calls") - F.col("median_calls")
    return (
        daily_counts.groupBy("event_source")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(DATE_COLUMN, "calls"))).alias(
                "calls_by_day"
            )
        )
        .withColumn("days", active_days)
        .select(
            "event_source", "calls_by_day", F.explode_outer("days").alias(DATE_COLUMN)
        )
        .select(
            "event_source",
            DATE_COLUMN,
            F.coalesce(F.col("calls_by_day")[F.col(DATE_COLUMN)], F.lit(0)).alias(
                "calls"
            ),
        )
        .withColumn("median_calls", F.median("calls").over(service_window))
        .withColumn(
            "spread",
            F.greatest(F.median(F.abs(deviation)).over(service_window), F.lit(1.0)),
        )
        .withColumn("score", deviation / F.col("spread"))
        .withColumn("is_anomaly", F.abs("score") > threshold)
    )
