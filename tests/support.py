"""Helpers for building small test inputs and comparing results against DuckDB.

All IDs, keys, tokens and addresses built by the tests are synthetic.
"""

import json
from collections import Counter
from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from auditloom.operators.skew import MIN_HOT_ROWS_SETTING
from auditloom.sources import tables

# A Monday, during business hours.
T0 = datetime(2026, 4, 20, 12, tzinfo=timezone.utc)

# Simulate large inputs: no table is auto-broadcast at planning time, and any key can qualify as hot.
LARGE_DATA_CONF = {
    MIN_HOT_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
}

# JSON columns whose formatting is ignored in comparisons.
JSON_COLUMNS = {
    "request_parameters",
    "response_elements",
    "additional_event_data",
    "service_event_details",
    "tls_details",
    "item_key",
}


def timestamp_at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the given DDL schema. Columns missing from a row are null."""
    struct = StructType.fromDDL(schema)
    unknown_columns = {name for row in rows for name in row} - set(struct.names)
    assert not unknown_columns
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def make_event(
    seconds: float = 0,
    name: str | None = "GetThing",
    service: str = "things",
    **columns,
) -> dict:
    """Build a flattened event row, ``seconds`` after ``T0``. Dictionaries are serialized as JSON."""
    return {
        "event_time": timestamp_at(seconds),
        "event_name": name,
        "event_source": f"{service}.cloud.example",
        "identity_id": 1,
        "region": "north-1",
        **dict.fromkeys(
            (
                "read_only",
                "management_event",
                "mfa_authenticated",
                "include_all_instances",
            ),
            False,
        ),
        **{
            key: json.dumps(value) if isinstance(value, dict) else value
            for key, value in columns.items()
        },
    }


def events(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of flattened events. Missing IDs default to ``e000``, ``e001`` and so on by position."""
    return make_df(
        spark,
        tables.EVENTS.schema,
        [{"event_id": f"e{i:03d}", **row} for i, row in enumerate(rows)],
    )


def make_envelope(
    fetch_seq: int,
    event_id: str | None,
    seconds: float = 0,
    body: dict | None = None,
    **columns,
) -> dict:
    """Build a valid envelope row, ``seconds`` after ``T0``. Overrides in ``body`` or ``columns`` can make it invalid."""
    return {
        "fetch_seq": fetch_seq,
        "event_id": event_id,
        "event_name": "GetThing",
        "event_source": "things.cloud.example",
        "envelope_time": timestamp_at(seconds),
        "payload": json.dumps(
            {"eventTime": timestamp_at(seconds).isoformat(), **(body or {})}
        ),
        **columns,
    }


def make_envelopes_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, tables.ENVELOPES.schema, list(rows))


def collect_in_order(df: DataFrame, *columns: str) -> list:
    """Collect rows in DataFrame order as tuples, or as scalars for a single column. Timestamps are in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    return [row[0] for row in rows] if table.num_columns == 1 else rows


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows like ``collect_in_order``, then sort them with nulls first."""

    def nulls_first_key(row):
        return [
            (value is not None, value)
            for value in (row if isinstance(row, tuple) else (row,))
        ]

    return sorted(collect_in_order(df, *columns), key=nulls_first_key)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_physical_plans(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Run ``action`` and return the physical plan of every query it triggers, including those for intermediate tables."""

    def get_recent_executions() -> dict[int, object]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        status_store = spark._jsparkSession.sharedState().statusStore()
        recent = status_store.executionsList(
            max(status_store.executionsCount() - 200, 0), 200
        )
        return {
            execution.executionId(): execution
            for execution in map(recent.apply, range(recent.size()))
        }

    last_seen_id = max(get_recent_executions(), default=-1)
    action()
    return [
        execution.physicalPlanDescription()
        for execution_id, execution in get_recent_executions().items()
        if execution_id > last_seen_id
    ]


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its stages read from files."""
    sc = spark.sparkContext
    job_group = f"counted-{id(action)}-{datetime.now()}"
    sc.setJobGroup(job_group, "counting rows")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same column names, types and rows, ignoring order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_counts = _row_counts(actual)
    expected_counts = _row_counts(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (extra[:3], missing[:3]) == ([], []), sorted(actual.column_names)


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: (
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
        )
        for field in table.schema
    }


def _row_counts(table: pa.Table) -> Counter:
    columns = (
        [_normalize_value(name, value) for value in table[name].to_pylist()]
        for name in sorted(table.column_names)
    )
    return Counter(zip(*columns))


def _normalize_value(column: str, value):
    if isinstance(value, float):
        return round(value, 9)
    if column in JSON_COLUMNS and value is not None:
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value
