"""Test the physical plan properties that determine how the jobs scale."""

import re
from pathlib import Path

import pytest

from auditloom.analyses.selection import get_latest_events
from auditloom.operators.skew import MIN_HOT_ROWS_SETTING
from auditloom.plans import ingestion, streams
from auditloom.plans.catalog import all_jobs
from auditloom.session import using_settings
from auditloom.sources.tables import EVENTS
from tests.support import (
    make_event,
    events,
    collect_in_order,
    get_physical_plan,
    capture_physical_plans,
)

LOADING_MODULES = (ingestion.__name__, streams.__name__)
REPORT_JOBS = {
    name: job
    for name, job in all_jobs().items()
    if job.__module__ not in LOADING_MODULES
}
MULTI_STEP_JOBS = (
    "load_pending_days",
    "load_star_schema",
    "migrate_normalized_store",
    "span_trace",
    "caller_context",
    "failed_request_diagnosis",
    "credential_lineage",
    "stolen_key_signals",
    "resource_inventory",
    "stream_create_then_not_found",
)


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "9999",
    }
    with using_settings(spark, settings):
        yield


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_avoids_python_udfs_cross_joins_forced_broadcasts_and_global_windows(
    spark, empty_dir, name
):
    plan = get_physical_plan(REPORT_JOBS[name](spark, empty_dir))
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|Broadcast", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


@pytest.mark.parametrize("name", MULTI_STEP_JOBS)
def test_multi_step_job_avoids_cross_joins_and_forced_broadcasts_on_skewed_data(
    spark, messy_dir, name
):
    with using_settings(spark, {MIN_HOT_ROWS_SETTING: "0"}):
        plans = capture_physical_plans(
            spark, lambda: all_jobs()[name](spark, messy_dir).toArrow()
        )
    assert len(plans) > 1
    for plan in plans:
        assert not re.search(
            "BatchEvalPython|InPandas|CartesianProduct|Broadcast|InMemoryRelation", plan
        )
        assert not re.search(r"windowspecdefinition\([^,]* (ASC|DESC)", plan)
    assert any("_salt" in plan or "_slice" in plan for plan in plans)


def test_load_parses_and_deduplicates_once(spark, messy_dir):
    plans = capture_physical_plans(
        spark, lambda: ingestion.load_run_summary(spark, messy_dir)
    )
    assert sum("from_json" in plan for plan in plans) == 1
    assert (
        sum(bool(re.search(r"windowspecdefinition\(event_id", plan)) for plan in plans)
        == 1
    )


def test_report_prunes_unused_columns(spark, data_dir):
    plan = get_physical_plan(REPORT_JOBS["service_profile"](spark, data_dir))
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<event_name:string,event_source:string>"
    ]


@pytest.mark.parametrize(
    ("name", "options", "pushed"),
    [
        ("operation_clients", {}, "GreaterThan(event_time"),
        ("request_timelines", {"request_id": "r"}, "EqualTo(request_id,r)"),
        ("error_catalog", {}, "IsNotNull(error_code)"),
        ("stale_roles", {}, "StringContains(request_parameters,roleArn)"),
    ],
)
def test_filters_are_pushed_down_to_file_scan(spark, data_dir, name, options, pushed):
    assert (
        pushed
        in get_physical_plan(REPORT_JOBS[name](spark, data_dir, **options)).split(
            "PushedFilters"
        )[1]
    )


def test_top_n_report_parses_json_after_limit(spark, data_dir):
    plan = get_physical_plan(REPORT_JOBS["authorization_failures"](spark, data_dir))
    assert plan.rindex("parseJson") < plan.index("TakeOrderedAndProject")
    assert "Exchange" not in plan


def test_get_latest_events_reads_full_rows_only_from_matching_partitions(spark, store):
    day = 86_400
    with store.load() as load:
        load.append(
            EVENTS,
            events(
                spark,
                make_event(0),
                make_event(day),
                make_event(day),
                make_event(2 * day),
            ),
        )
    # Add a file with valid timestamps but the wrong event_id type to the oldest partition, so a full read would fail.
    (path,) = Path(store.root).glob("*/event_date=2026-04-20/*.parquet")
    wrong_schema_df = spark.read.parquet(str(path)).selectExpr(
        "event_time", "1 as event_id"
    )
    wrong_schema_df.write.mode("append").parquet(str(path.parent))
    assert collect_in_order(get_latest_events(store.read(EVENTS), 2), "event_id") == [
        "e003",
        "e001",
    ]
