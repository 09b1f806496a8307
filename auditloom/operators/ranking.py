"""Ranking and top-N helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditloom.functions.columns import ColumnOrName


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], *order_by: ColumnOrName, count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows per key in the given order. Null keys form their own group.

    For counts up to 1,000, Spark also applies the limit before the shuffle, so each task shuffles at most
    ``count`` rows per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= count).drop("_rank")


def top_n(
    df: DataFrame, limit: int, measure: str, *tie_breakers: ColumnOrName
) -> DataFrame:
    """Return the top ``limit`` rows by ``measure``, ordering ties by ``tie_breakers`` ascending, nulls first."""
    return df.orderBy(F.desc(measure), *tie_breakers).limit(limit)


def grand_total(df: DataFrame, measure: str) -> Column:
    """Return a column's sum as a scalar subquery, for use in another DataFrame without a global window."""
    return df.agg(F.sum(measure)).scalar()
