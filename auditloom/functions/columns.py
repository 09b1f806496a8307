"""Helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def all_not_null(*names: str) -> Column:
    """True where none of the named columns is null."""
    return all_of(F.col(name).isNotNull() for name in names)


def is_true(condition: Column) -> Column:
    """Return the condition as a non-nullable boolean, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def first_match(
    rules: Mapping[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the label of the first matching rule, falling back to ``otherwise`` (a literal label or a column)."""
    (label, condition), *remaining_rules = rules.items()
    result = F.when(condition, label)
    for label, condition in remaining_rules:
        result = result.when(condition, label)
    return result.otherwise(otherwise)


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column for an expensive expression, ensuring it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it. Wrapping the expression in a
    generator prevents this while still allowing predicate pushdown on the other columns.
    """
    return df.withColumn(name, F.explode(F.array(expression)))
