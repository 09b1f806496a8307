"""Check every job against its independent reference SQL on sample, messy and empty datasets."""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from auditloom.plans.catalog import all_jobs, cross_check_sql, read_sql
from auditloom.session import using_settings
from tests.support import LARGE_DATA_CONF, assert_same_rows, run_sql

JOBS, STATEMENTS = all_jobs(), cross_check_sql()
JOBS_DOC = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
DOCUMENTED_COLUMNS = dict(
    re.findall(r"^\| `(\w+)` \| .+ \| (.+) \|$", JOBS_DOC, re.MULTILINE)
)

# Merges may assign any unused surrogate key, so that column is excluded from the SQL comparison.
# Each value is (reference SQL name, surrogate key column, target table).
MERGE_JOBS = {
    "merge_value_dimensions": ("shared/merged_values", "value_id", "dimension_values"),
    "merge_identities": ("shared/merged_callers", "identity_id", "identities"),
    "merge_issuers": ("shared/merged_issuers", "issuer_id", "issuers"),
}

# These jobs have no single correct result; their invariants are tested elsewhere.
JOBS_WITHOUT_EXACT_RESULTS = {
    "sample_service_calls",
    "approx_daily_cardinalities",
    "approx_session_age_quantiles",
    "caller_behavior_clusters",
    "error_message_templates",
}


def run_selected_jobs(request, spark, input_dir: str) -> dict[str, Future]:
    """Concurrently run the job for each selected test that uses the calling fixture."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, input_dir).toArrow(), JOBS[name])
            for name in job_names
        }


@pytest.fixture(scope="module")
def on_sample_data(request, spark, data_dir):
    return run_selected_jobs(request, spark, data_dir)


@pytest.fixture(scope="module")
def on_messy_data(request, spark, messy_dir):
    with using_settings(spark, LARGE_DATA_CONF):
        return run_selected_jobs(request, spark, messy_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


def test_all_jobs_are_documented():
    assert list(DOCUMENTED_COLUMNS) == list(JOBS)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql_on_sample_data(on_sample_data, data_dir, name):
    result = on_sample_data[name].result()
    assert ", ".join(result.column_names) == DOCUMENTED_COLUMNS[name]
    assert result.num_rows > 0
    assert_same_rows(result, run_sql(data_dir, STATEMENTS[name]))


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql_on_messy_data(on_messy_data, messy_dir, name):
    result = on_messy_data[name].result()
    assert result.num_rows > 0
    assert_same_rows(result, run_sql(messy_dir, STATEMENTS[name]))


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(on_empty_tables, empty_dir, name):
    result = on_empty_tables[name].result()
    if name in STATEMENTS:
        assert_same_rows(result, run_sql(empty_dir, STATEMENTS[name]))
    else:
        assert result.num_rows == 0


@pytest.mark.parametrize("name", MERGE_JOBS)
@pytest.mark.parametrize("data", ["data_dir", "messy_dir"])
def test_merge_preserves_existing_ids_and_assigns_unique_new_ids(
    spark, request, data, name
):
    input_dir, (sql_name, id_column, table) = (
        request.getfixturevalue(data),
        MERGE_JOBS[name],
    )
    result = JOBS[name](spark, input_dir).toArrow()
    result_without_id = result.drop_columns(id_column)
    assert_same_rows(
        result_without_id,
        run_sql(input_dir, read_sql(sql_name)).select(result_without_id.column_names),
    )

    id_pairs = list(zip(result["stored_id"].to_pylist(), result[id_column].to_pylist()))
    new_ids = [assigned_id for stored_id, assigned_id in id_pairs if stored_id is None]
    existing_ids = set(run_sql(input_dir, f"FROM {table}")[id_column].to_pylist())
    assert all(
        assigned_id == stored_id
        for stored_id, assigned_id in id_pairs
        if stored_id is not None
    )
    assert len(set(new_ids) - existing_ids - {None}) == len(new_ids) > 0
