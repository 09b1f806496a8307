"""Surrogate keys for the shared dimensions: string values, callers and session issuer roles.

A merge reuses the lowest stored id for each natural key and appends a row for each new key. Dimensions are
append-only, so a caller or role keeps the attributes of its first occurrence, and merges are idempotent.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.operators.ranking import first_per_key
from auditloom.operators.skew import is_broadcastable, null_safe_join, salted_join
from auditloom.session import shuffle_partitions
from auditloom.sources.store import Load, Store
from auditloom.sources.tables import (
    EVENT_KEY,
    IDENTITIES,
    ISSUERS,
    DIMENSION_VALUES,
    Table,
)

# The fact table's foreign key for each value dimension. A dimension is named after the event attribute it holds.
VALUE_FOREIGN_KEYS = {
    "event_name": "event_name_id",
    "event_source": "source_id",
    "region": "region_id",
    "user_agent": "user_agent_id",
    "error_code": "error_code_id",
    "event_type": "type_id",
    "event_category": "category_id",
}
INVOKER = "invoker"
VALUE_ATTRIBUTES = {
    **{dimension: dimension for dimension in VALUE_FOREIGN_KEYS},
    INVOKER: "invoked_by",
}

# The event name and region foreign keys are never null. Missing values get a sentinel id that no real value can have.
REQUIRED_FOREIGN_KEYS = ("event_name_id", "region_id")
NO_VALUE_ID = -(2**63)

# Legacy rows may have dangling foreign keys. New ids start far above the range of the legacy id sequences, so that a
# dangling key never resolves to an unrelated new row.
NEW_ID_OFFSET = 2**50

# monotonically_increasing_id stores the row's position in this many low bits, and the partition id in the upper bits.
_POSITION_BITS = 33

VALUE_KEY = ("dimension", "value_text")
ISSUER_KEY = ("issuer_principal_id", "issuer_arn")
ISSUER_ATTRIBUTES = (*ISSUER_KEY, "issuer_type", "issuer_name", "issuer_account")

_CREDENTIAL_COLUMNS = ("principal_id", "identity_arn", "access_key_id")
_ORIGIN_COLUMNS = ("identity_type", "identity_account", "invoked_by")
_CALLER_KEY = (*_CREDENTIAL_COLUMNS, "_origin")
CALLER_ATTRIBUTES = (*_CREDENTIAL_COLUMNS, *_ORIGIN_COLUMNS, "user_name")


def assign_value_ids(
    load: Load,
    deliveries: DataFrame,
    dimensions: Iterable[str] = tuple(VALUE_ATTRIBUTES),
) -> DataFrame:
    """Return the deliveries' distinct values for the given dimensions, with ``value_id`` and ``is_new``."""
    value_structs = [
        F.struct(
            F.lit(dimension).alias("dimension"),
            F.col(VALUE_ATTRIBUTES[dimension]).alias("value_text"),
        )
        for dimension in dimensions
    ]
    incoming = deliveries.select(F.inline(F.array(*value_structs))).filter(
        F.isnotnull("value_text")
    )
    return _assign_ids(
        load, incoming, load.store.read(DIMENSION_VALUES), VALUE_KEY, DIMENSION_VALUES
    )


def assign_identity_ids(load: Load, deliveries: DataFrame) -> DataFrame:
    """Return the first occurrence of each caller in the deliveries, with ``identity_id`` and ``is_new``."""
    callers = _with_caller_key(deliveries.select("fetch_seq", *CALLER_ATTRIBUTES))
    # Materializing gives Spark accurate size statistics, so a small batch joins without shuffling the stored callers.
    incoming = load.scratch.materialize(
        first_per_key(callers, _CALLER_KEY, "fetch_seq")
    )
    stored = null_safe_join(
        load.store.look_up(IDENTITIES, incoming),
        incoming,
        _CREDENTIAL_COLUMNS,
        "left_semi",
    )
    return _assign_ids(
        load, incoming, _as_callers(stored, load.store), _CALLER_KEY, IDENTITIES
    )


def assign_issuer_ids(load: Load, deliveries: DataFrame) -> DataFrame:
    """Return the first occurrence of each issuer role in the deliveries, with ``issuer_id`` and ``is_new``."""
    sessions = deliveries.select("fetch_seq", *ISSUER_ATTRIBUTES).filter(
        F.coalesce(*ISSUER_KEY).isNotNull()
    )
    incoming = first_per_key(sessions, ISSUER_KEY, "fetch_seq")
    return _assign_ids(load, incoming, load.store.read(ISSUERS), ISSUER_KEY, ISSUERS)


def filter_new_rows(df: DataFrame) -> DataFrame:
    """Return the rows with newly assigned ids, which need to be appended to their dimension table."""
    return df.filter("is_new")


def build_new_caller_rows(
    callers: DataFrame, values: DataFrame
) -> dict[Table, DataFrame]:
    """Build the rows to append for new callers. New values are included because callers reference their invokers."""
    new_callers = filter_new_rows(callers)
    return {
        DIMENSION_VALUES: filter_new_rows(values),
        IDENTITIES: _with_value_id(
            new_callers, values, INVOKER, "invoker_id", new_callers
        ),
    }


def distinct_values(store: Store) -> DataFrame:
    """Deduplicate the stored dimension values, keeping the lowest id of each."""
    return (
        store.read(DIMENSION_VALUES)
        .groupBy(*VALUE_KEY)
        .agg(F.min("value_id").alias("value_id"))
    )


def distinct_callers(store: Store) -> DataFrame:
    """Deduplicate the stored callers, keeping the row with the lowest id."""
    callers = _as_callers(store.read(IDENTITIES), store)
    return first_per_key(callers, _CALLER_KEY, "identity_id").select(
        *CALLER_ATTRIBUTES, "identity_id"
    )


def distinct_issuers(store: Store) -> DataFrame:
    """Deduplicate the stored issuer roles, keeping the row with the lowest id."""
    return first_per_key(store.read(ISSUERS), ISSUER_KEY, "issuer_id").select(
        *ISSUER_ATTRIBUTES, "issuer_id"
    )


def with_identity_id(
    events: DataFrame, callers: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Join ``identity_id`` from ``callers`` onto the events, using their source deliveries to detect hot keys."""
    ids = callers.select(*_CALLER_KEY, "identity_id")
    hot = _with_caller_key(deliveries)
    return salted_join(
        _with_caller_key(events), ids, _CALLER_KEY, "left", salt_by=EVENT_KEY, hot=hot
    ).drop("_origin")


def with_issuer_id(
    events: DataFrame, issuers: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Join ``issuer_id`` from ``issuers`` onto the events, using their source deliveries to detect hot keys."""
    ids = issuers.select(*ISSUER_KEY, "issuer_id")
    return salted_join(
        events, ids, ISSUER_KEY, "left", salt_by=EVENT_KEY, hot=deliveries
    )


def with_value_ids(
    events: DataFrame, values: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Join the foreign keys from ``values`` onto the events, using their source deliveries to detect hot keys."""
    for dimension, fk in VALUE_FOREIGN_KEYS.items():
        events = _with_value_id(events, values, dimension, fk, deliveries)
    return events.withColumns(
        {fk: F.coalesce(fk, F.lit(NO_VALUE_ID)) for fk in REQUIRED_FOREIGN_KEYS}
    )


def resolve_facts(
    facts: DataFrame, values: DataFrame, identities: DataFrame, issuers: DataFrame
) -> DataFrame:
    """Denormalize facts into the flat events that all analyses use.

    Rows with unmatched foreign keys are kept with null attributes; ``identity_known`` indicates whether the caller was
    found. No broadcast is forced, because the identities table grows with every temporary access key.
    """
    events = _resolve_value_ids(facts, values, **VALUE_FOREIGN_KEYS)
    callers = identities.withColumn("identity_known", F.lit(True))
    for fk, dimension_df in (("identity_id", callers), ("issuer_id", issuers)):
        events = salted_join(
            events, dimension_df, [fk], "left", salt_by=EVENT_KEY, hot=facts
        )
    events = _resolve_value_ids(events, values, invoked_by="invoker_id")
    return events.withColumn("identity_known", F.isnotnull("identity_known"))


def _assign_ids(
    load: Load,
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    table: Table,
) -> DataFrame:
    """Assign each incoming key its lowest stored id or a new one, and add ``is_new``.

    Incoming rows that share a key must be identical. New ids exceed all stored ids and are interleaved across
    partitions, which guarantees uniqueness without numbering all rows in one task. The result is materialized
    immediately because the ids are nondeterministic and could change if a task is rerun.
    """
    id_col = next(iter(table.columns))
    non_key_columns = [name for name in incoming.columns if name not in keys]
    row_id = F.col("_row")
    num_partitions = shuffle_partitions(incoming.sparkSession)
    partition_id = F.shiftright(row_id, _POSITION_BITS)
    position = row_id.bitwiseAND(2**_POSITION_BITS - 1)
    new_id = (
        load.store.highest(table, id_col, NEW_ID_OFFSET)
        + 1
        + position * num_partitions
        + partition_id
    )
    assigned = (
        incoming.unionByName(stored.select(*keys, id_col), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.min(id_col).alias(id_col),
            F.bool_or(F.isnull(id_col)).alias("is_offered"),
            *(F.max(name).alias(name) for name in non_key_columns),
        )
        .filter("is_offered")
        .withColumn("_row", F.monotonically_increasing_id())
        .select(
            *incoming.columns,
            F.isnull(id_col).alias("is_new"),
            F.coalesce(id_col, new_id).alias(id_col),
        )
    )
    return load.scratch.materialize(assigned)


def _with_caller_key(callers: DataFrame) -> DataFrame:
    """Add ``_origin``, the fallback key for callers without credentials, such as services."""
    return callers.withColumn(
        "_origin",
        F.when(
            F.coalesce(*_CREDENTIAL_COLUMNS).isNull(),
            F.to_json(F.array(*_ORIGIN_COLUMNS)),
        ),
    )


def _as_callers(identities: DataFrame, store: Store) -> DataFrame:
    return _with_caller_key(
        _resolve_value_ids(
            identities, store.read(DIMENSION_VALUES), invoked_by="invoker_id"
        )
    )


def _resolve_value_ids(
    rows: DataFrame, values: DataFrame, **foreign_keys: str
) -> DataFrame:
    """Replace foreign keys with their values. Keys are skewed, so salt the join if the lookup cannot be broadcast."""
    resolved = rows
    lookup = values.select("value_id", "value_text")
    can_broadcast = is_broadcastable(lookup)
    for name, fk in foreign_keys.items():
        renamed_lookup = lookup.toDF(fk, name)
        if can_broadcast:
            resolved = resolved.join(renamed_lookup, fk, "left")
        else:
            resolved = salted_join(
                resolved,
                renamed_lookup,
                [fk],
                "left",
                salt_by=rows.columns[:1],
                hot=rows,
            )
    return resolved.drop(*foreign_keys.values())


def _with_value_id(
    rows: DataFrame,
    values: DataFrame,
    dimension: str,
    fk: str,
    hot_key_source: DataFrame,
) -> DataFrame:
    attribute = VALUE_ATTRIBUTES[dimension]
    ids = (
        values.filter(F.col("dimension") == dimension)
        .select("value_text", "value_id")
        .toDF(attribute, fk)
    )
    return salted_join(
        rows, ids, [attribute], "left", salt_by=["fetch_seq"], hot=hot_key_source
    )
