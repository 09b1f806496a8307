"""Aggregate and ratio expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditloom.functions.columns import ColumnOrName, as_column


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int = 1
) -> Column:
    """Divide two counts, rounding half up. Integer arithmetic prevents 1.005 from rounding to 1.00."""
    scale = 10**decimals
    dividend = as_column(numerator)
    divisor = F.nullif(denominator, F.lit(0))
    return F.call_function(
        "div", dividend * (2 * scale) + divisor, divisor * 2
    ) / float(scale)


def percent(part: ColumnOrName, total: ColumnOrName, decimals: int = 1) -> Column:
    """Return the count ``part`` as a percentage of ``total``, rounded half up."""
    return ratio(as_column(part) * 100, total, decimals)


def count_as(name: str) -> Column:
    """Return the row count of a group, aliased as ``name``."""
    return F.count(F.lit(1)).alias(name)


def sum_if(condition: Column, amount: ColumnOrName) -> Column:
    """Sum ``amount`` over the rows of a group that match ``condition``, or return 0 if none match."""
    return F.sum(F.when(condition, as_column(amount)).otherwise(0))


def first_last_seen() -> list[Column]:
    """Return the ``first_seen`` and ``last_seen`` aggregates for a group of events."""
    return [
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    ]


def merge_first_last_seen() -> list[Column]:
    """Return aggregates that roll up existing ``first_seen`` and ``last_seen`` columns."""
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]


def event_order_struct(*columns: ColumnOrName) -> Column:
    """Build a struct of event time, id and ``columns``, so ``min`` picks the earliest event and ``max`` the latest."""
    return F.struct("event_time", "event_id", *columns)
