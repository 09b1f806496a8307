"""Date and timestamp helpers. All operate in UTC, regardless of the session time zone."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditloom.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Inclusive bounds for business hours and days. Days run Monday to Friday in ``dayofweek`` numbering (Sunday is 1).
BUSINESS_HOURS = (9, 18)
BUSINESS_DAYS = (2, 6)

ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
NUMBER_PATTERN = r"\A[+-]?\d+(\.\d+)?([eE][+-]?\d{1,3})?\z"

# Epoch seconds of the start of year 1 and the end of year 9999.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def timestamp_literal(value: datetime | date) -> Column:
    """Build a timestamp literal. A naive datetime is treated as UTC, and a date as midnight UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return F.lit(value if value.tzinfo else value.replace(tzinfo=timezone.utc))


def trailing_dates(end_date: date, days_back: int) -> list[date]:
    """Return ``end_date`` and the preceding ``days_back`` dates in ascending order."""
    if days_back < 0:
        raise ValueError(f"days_back must not be negative, got {days_back}")
    return [end_date - timedelta(days=offset) for offset in range(days_back, -1, -1)]


def time_slot(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, 0 to 23."""
    return F.pmod(time_slot(timestamp, SECONDS_PER_HOUR), F.lit(24)).cast("int")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(
        time_slot(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def to_local_time(timestamp: ColumnOrName, time_zone: str) -> Column:
    """Shift a timestamp so that the ``utc_`` functions return its local date and hour in ``time_zone``."""
    return (
        as_column(timestamp)
        if time_zone == "UTC"
        else F.from_utc_timestamp(timestamp, time_zone)
    )


def day_name(timestamp: ColumnOrName) -> Column:
    """Return the full English weekday name of a timestamp."""
    return F.date_format(utc_date(timestamp), "EEEE")


def on_business_day(timestamp: ColumnOrName) -> Column:
    """True from Monday to Friday."""
    return F.dayofweek(utc_date(timestamp)).between(*BUSINESS_DAYS)


def in_business_hours(timestamp: ColumnOrName) -> Column:
    """True from Monday to Friday, 09:00:00 to 18:59:59."""
    return on_business_day(timestamp) & utc_hour(timestamp).between(*BUSINESS_HOURS)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of seconds from ``start`` to ``end``."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of milliseconds from ``start`` to ``end``."""
    return F.unix_millis(end) - F.unix_millis(start)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a zone, truncated to seconds. Return null for any other input."""
    return F.when(
        text.rlike(ISO_TIMESTAMP_PATTERN),
        F.timestamp_seconds(F.unix_seconds(text.try_cast("timestamp"))),
    )


def parse_epoch(text: Column) -> Column:
    """Parse epoch seconds, floored to whole seconds. Return null if non-numeric or outside years 1 to 9999."""
    seconds = F.floor(
        F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38, 24)"))
    ).cast("long")
    return F.when(seconds.between(*EPOCH_RANGE), F.timestamp_seconds(seconds))
