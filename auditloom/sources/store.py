"""An append-only store of plain Parquet tables, partitioned by UTC date::

    <root>/audit_events/event_date=2026-04-29/part-....parquet

Audit data is evidence, so files are never modified or deleted once written. Every row carries the ``load_id`` of the
load that wrote it, which is that load's start time in microseconds. In upserted tables, reads return the row with the
highest ``load_id`` for each key. When partitions are cleared for a reload, tombstones in ``<table>_emptied`` record the
``load_id`` below which their rows are ignored.

Each table supports one writer at a time, and there are no cross-table transactions. Loads are idempotent because they
append only missing rows and write their ledger last.
"""

import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from auditloom.functions.times import utc_date
from auditloom.operators.calendars import days_to_df
from auditloom.operators.pruning import Range, overlaps_day, filter_time_ranges
from auditloom.operators.ranking import first_per_key
from auditloom.session import configure, run_in_parallel
from auditloom.sources.files import Files
from auditloom.sources.tables import DATE_COLUMN, Table
from auditloom.sources.workspace import Scratch

LOAD_ID, KEY_HASH = "load_id", "key_hash"

# Maximum number of keys for a Bloom filter lookup; with more, few row groups could be skipped.
MAX_LOOKUP_KEYS = 2_000


class Store:
    """A collection of Parquet tables under ``root``.

    Args:
        history: the directory of base tables that the store builds on: either plain ``<name>.parquet`` tables or a
            store that no longer changes. They are read in place and never copied. The path is persisted in the store;
            without one, the plain tables in ``root`` are the base tables.
    """

    def __init__(self, spark: SparkSession, root: str, history: str | None = None):
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")
        self.files = Files(spark)
        self._history_file = f"{self.root}/history.txt"
        history = self.files.absolute(str(history)) if history else None
        if history and not self.files.exists(history):
            raise FileNotFoundError(f"no history at {history}")
        has_external_history = history and history != self.files.absolute(self.root)
        self._history = (
            history
            if has_external_history
            else self.files.read_text(self._history_file)
        )
        self._highest_seen: dict[tuple[str, str], int] = {}

    def folder(self, table: Table) -> str:
        """Return the directory that loads append a table's rows to."""
        return f"{self.root}/{table.name}"

    def has(self, table: Table) -> bool:
        """Return whether the table exists in the history or has been written by a load."""
        return self.files.exists(self.folder(table)) or self._has_history(table)

    def read(self, table: Table, ranges: Sequence[Range] | None = None) -> DataFrame:
        """Return a snapshot of the table that later loads do not affect. A table that was never written is empty.

        Date-partitioned tables have an extra ``event_date`` column, and filtering on it prunes partitions.
        If time ``ranges`` are given, only rows within them are returned, and files in other partitions are not listed.
        """
        df = self._current(table, self.appended(table, ranges))
        return df if ranges is None else filter_time_ranges(df, ranges)

    def look_up(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows that match ``keys_df`` on the table's ``looked_up_by`` columns."""
        appended_df = self.appended(table)
        if appended_df is not None:
            hashes = [
                row[0]
                for row in keys_df.select(_key_hash(table)).take(MAX_LOOKUP_KEYS + 1)
            ]
            if len(hashes) <= MAX_LOOKUP_KEYS:
                appended_df = appended_df.filter(
                    f"{KEY_HASH} in ({', '.join(map(str, hashes)) or 'null'})"
                )
        return self._current(table, appended_df)

    def highest(self, table: Table, column: str, lower_bound: int) -> int:
        """Return the maximum of an integer column, or ``lower_bound`` if no value exceeds it.

        The result is cached as a high-water mark so that later calls can skip files that were already scanned.
        """
        lower_bound = max(
            lower_bound, self._highest_seen.get((table.name, column), lower_bound)
        )
        max_row = (
            self.read(table)
            .select(column)
            .filter(F.col(column) > lower_bound)
            .orderBy(F.desc(column))
            .first()
        )
        self._highest_seen[table.name, column] = max_value = (
            max_row[0] if max_row else lower_bound
        )
        return max_value

    def appended(
        self, table: Table, ranges: Sequence[Range] | None = None
    ) -> DataFrame | None:
        """Return all rows that loads appended to a table, with ``load_id``, or None if there is nothing to read.

        If ``ranges`` are given, only the date partitions that overlap them are read.
        """
        table_dir = self.folder(table)
        if ranges is None:
            paths = [table_dir] if self.files.exists(table_dir) else []
        else:
            partitions = self.files.names(table_dir, f"{DATE_COLUMN}=")
            paths = [
                f"{table_dir}/{name}"
                for name in partitions
                if overlaps_day(ranges, name.removeprefix(f"{DATE_COLUMN}="))
            ]
        metadata_fields = [
            f"{LOAD_ID} bigint",
            *[f"{KEY_HASH} bigint"] * bool(table.looked_up_by),
        ]
        schema = ", ".join(
            [
                table.schema,
                *metadata_fields,
                *[f"{DATE_COLUMN} date"] * bool(table.day_of),
            ]
        )
        return (
            self.spark.read.schema(schema).option("basePath", table_dir).parquet(*paths)
            if paths
            else None
        )

    @contextmanager
    def load(self) -> Iterator["Load"]:
        """Start a load whose writes share one ``load_id`` and a scratch directory for intermediate results."""
        if self._history and not self.files.exists(self._history_file):
            self.files.write_text(self._history_file, self._history)
        with Scratch(self.spark, "load") as scratch:
            yield Load(self, time.time_ns() // 1_000, scratch)

    def copy_to(self, root: str, tables: Sequence[Table]) -> "Store":
        """Compact the current rows of ``tables`` into a new store that has no history."""
        if self.files.exists(root):
            raise FileExistsError(root)
        target_store = Store(self.spark, root)
        with target_store.load() as load:
            for table in filter(self.has, tables):
                df = self.read(table)
                load.append(table, df if table.day_of else df.hint("rebalance"))
        return target_store

    def _current(self, table: Table, appended_df: DataFrame | None) -> DataFrame:
        source_dfs = [] if appended_df is None else [appended_df.drop(KEY_HASH)]
        if self._has_history(table):
            source_dfs.append(
                self._read_history(table).withColumn(LOAD_ID, F.lit(0).cast("long"))
            )
        if not source_dfs:
            null_columns = [
                F.lit(None).cast(data_type).alias(name)
                for name, data_type in table.columns.items()
            ]
            return _with_partition_date(
                self.spark.range(1).select(null_columns).limit(0), table
            )
        df = self._without_emptied(table, reduce(DataFrame.unionByName, source_dfs))
        if table.upsert_key and appended_df is not None:
            df = first_per_key(
                df,
                [*table.upsert_key, *[DATE_COLUMN] * bool(table.day_of)],
                F.desc(LOAD_ID),
            )
        return df.drop(LOAD_ID)

    def _without_emptied(self, table: Table, df: DataFrame) -> DataFrame:
        tombstone_dir = f"{self.folder(table)}_emptied"
        if not self.files.exists(tombstone_dir):
            return df
        tombstones = self.spark.read.schema(
            f"{DATE_COLUMN} date, {LOAD_ID} bigint"
        ).parquet(tombstone_dir)
        cutoff_ids = dict(tombstones.groupBy(DATE_COLUMN).max(LOAD_ID).collect())
        df = df.filter(F.col(LOAD_ID) >= cutoff_ids.pop(None, 0))
        if not cutoff_ids:
            return df
        cutoff_id = F.map_from_arrays(
            F.lit(list(cutoff_ids)), F.lit(list(cutoff_ids.values()))
        )[F.col(DATE_COLUMN)]
        return df.filter(F.col(LOAD_ID) >= F.coalesce(cutoff_id, F.lit(0)))

    def _has_history(self, table: Table) -> bool:
        if self._history:
            return Store(self.spark, self._history).has(table)
        return self.files.exists(f"{self.root}/{table.name}.parquet")

    def _read_history(self, table: Table) -> DataFrame:
        if self._history:
            return Store(self.spark, self._history).read(table)
        return _with_partition_date(
            self.spark.read.schema(table.schema).parquet(
                f"{self.root}/{table.name}.parquet"
            ),
            table,
        )


class Load:
    """A group of writes that share one ``load_id``. Create one with ``Store.load``."""

    def __init__(self, store: Store, load_id: int, scratch: Scratch):
        self.store = store
        self.load_id = load_id
        self.scratch = scratch

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table. If the table has an upsert key, the rows must be unique on that key.

        Rows of date-partitioned tables are range-partitioned by timestamp, which keeps the file count low and lets time
        filters skip files.
        """
        df = df.select(*table.columns, F.lit(self.load_id).alias(LOAD_ID))
        if table.looked_up_by:
            df = df.withColumn(KEY_HASH, _key_hash(table))
        if table.day_of:
            range_columns = dict.fromkeys([table.day_of, next(iter(table.columns))])
            df = df.repartitionByRange(*range_columns).withColumn(
                DATE_COLUMN, utc_date(table.day_of)
            )
            writer = df.sortWithinPartitions(
                DATE_COLUMN, table.day_of
            ).write.partitionBy(DATE_COLUMN)
        else:
            writer = df.write
        for column in (*table.searched_by, KEY_HASH):
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        self._add_files(
            writer.option("parquet.bloom.filter.adaptive.enabled", "true"),
            self.store.folder(table),
        )

    def append_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Append to several tables in parallel."""
        run_in_parallel(
            self.store.spark,
            *(partial(self.append, *entry) for entry in dfs_by_table.items()),
        )

    def append_in_turn(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Append to several tables sequentially, so that an interrupted load leaves no dangling references."""
        for entry in dfs_by_table.items():
            self.append(*entry)

    def empty(self, table: Table, days: Sequence[date] | None = None) -> None:
        """Soft-delete a table's rows from the history and earlier loads, optionally only for ``days``.

        This writes tombstones and does not remove any data files.
        """
        spark = self.store.spark
        if self.store.has(table):
            tombstones = (
                spark.sql(f"select date(null) as {DATE_COLUMN}")
                if days is None
                else days_to_df(spark, days, DATE_COLUMN)
            )
            tombstones = tombstones.withColumn(LOAD_ID, F.lit(self.load_id)).coalesce(1)
            self._add_files(tombstones.write, f"{self.store.folder(table)}_emptied")

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the entire contents of a table with ``df``."""
        self.empty(table)
        self.append(table, df)

    def written(self, table: Table) -> DataFrame:
        """Read back the rows that this load has written to a table."""
        return (
            self.store.appended(table)
            .filter(F.col(LOAD_ID) == self.load_id)
            .select(*table.columns)
        )

    def _add_files(self, writer: DataFrameWriter, output_dir: str) -> None:
        # With the default attempt ID, Hadoop would also commit the completed task output left by a killed write.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", self.load_id % 2**31
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").mode(
            "append"
        ).parquet(output_dir)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a store or a directory of plain ``<name>.parquet`` tables. Raise if it does not exist."""
    store = Store(spark, data_dir)
    if not store.has(table):
        raise FileNotFoundError(f"no table {table.name} in {data_dir}")
    return store.read(table)


def _key_hash(table: Table) -> Column:
    return F.xxhash64(*table.looked_up_by)


def _with_partition_date(df: DataFrame, table: Table) -> DataFrame:
    """Keep only the table's columns, plus ``event_date`` if the table is date-partitioned.

    An existing ``event_date`` column is reused so that partition pruning still works on a date-partitioned history.
    """
    extra_columns = set(df.columns) - set(table.columns)
    if table.day_of:
        df = (
            df
            if DATE_COLUMN in extra_columns
            else df.withColumn(DATE_COLUMN, utc_date(table.day_of))
        )
        extra_columns.discard(DATE_COLUMN)
    return df.drop(*extra_columns)
