"""String helpers. Matching is case-insensitive because logs use inconsistent casing for names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditloom.functions.columns import ColumnOrName, any_of


def equals_any(column: ColumnOrName, *values: str) -> Column:
    """True where the string equals any of the values."""
    return F.lower(column).isin([value.lower() for value in values])


def contains_any(column: ColumnOrName, *substrings: str) -> Column:
    """True where the string contains any of the substrings, which are matched literally rather than as patterns."""
    lowered = F.lower(column)
    return any_of(lowered.contains(substring.lower()) for substring in substrings)


def starts_with_any(column: ColumnOrName, *prefixes: str) -> Column:
    """True where the string starts with any of the prefixes."""
    lowered = F.lower(column)
    return any_of(lowered.startswith(prefix.lower()) for prefix in prefixes)


def is_service(column: ColumnOrName, *services: str) -> Column:
    """True where a host name such as ``lambda.cloud.example`` belongs to one of the services, such as ``lambda``."""
    return starts_with_any(column, *(f"{service}." for service in services))


def null_if_empty(column: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(column, F.lit(""))


def concat_sorted(values: ColumnOrName, separator: str) -> Column:
    """Join a string array, sorted by lowercase value and then by original value. Return null for an empty array."""
    sort_keys = F.transform(
        values,
        lambda value: F.struct(F.lower(value).alias("folded"), value.alias("text")),
    )
    return F.when(
        F.size(values) > 0, F.array_join(F.sort_array(sort_keys)["text"], separator)
    )
