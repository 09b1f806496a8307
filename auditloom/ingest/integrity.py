"""Referential integrity checks. Foreign keys are not enforced on write."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.functions.columns import all_not_null
from auditloom.functions.measures import count_as, sum_if
from auditloom.ingest.dimensions import VALUE_FOREIGN_KEYS
from auditloom.sources.store import Store
from auditloom.sources.tables import (
    EVENT_KEY,
    EVENTS,
    FACT_RESOURCES,
    FACTS,
    IDENTITIES,
    ISSUERS,
    RESOURCES,
    DIMENSION_VALUES,
)

# Each entry is (table, foreign key columns, referenced table, referenced key).
FOREIGN_KEYS = (
    (RESOURCES, EVENT_KEY, EVENTS, EVENT_KEY),
    (FACT_RESOURCES, EVENT_KEY, FACTS, EVENT_KEY),
    (EVENTS, ("identity_id",), IDENTITIES, ("identity_id",)),
    (FACTS, ("identity_id",), IDENTITIES, ("identity_id",)),
    (FACTS, ("issuer_id",), ISSUERS, ("issuer_id",)),
    *(
        (FACTS, (fk,), DIMENSION_VALUES, ("value_id",))
        for fk in VALUE_FOREIGN_KEYS.values()
    ),
    (IDENTITIES, ("invoker_id",), DIMENSION_VALUES, ("value_id",)),
)


def check_referential_integrity(store: Store) -> DataFrame:
    """Count, per foreign key, the referencing rows and the orphaned rows that an inner join would drop.

    Rows are pre-aggregated by key before the join, so a hot key is looked up only once.
    """
    if not any(store.has(table) for table, *_ in FOREIGN_KEYS):
        raise FileNotFoundError(f"no tables to check in {store.root}")
    checks = []
    for table, fk_columns, target, target_key in FOREIGN_KEYS:
        lookup = (
            store.read(target)
            .select(*target_key, F.lit(True))
            .toDF(*fk_columns, "found")
        )
        key_counts = (
            store.read(table)
            .filter(all_not_null(*fk_columns))
            .groupBy(*fk_columns)
            .agg(count_as("uses"))
        )
        checks.append(
            key_counts.join(lookup, list(fk_columns), "left").agg(
                F.lit(table.name).alias("table_name"),
                F.lit(", ".join(fk_columns)).alias("link_columns"),
                F.lit(target.name).alias("target_table"),
                F.sum("uses").alias("linking_rows"),
                sum_if(F.isnull("found"), "uses").alias("dangling_rows"),
            )
        )
    return reduce(DataFrame.unionByName, checks).fillna(0)
