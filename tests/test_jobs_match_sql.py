"""Every job with a reference SQL statement matches the result of running that statement in DuckDB."""

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, Row

from billweave.cli import find_jobs
from billweave.plans import load_sql_statements
from billweave.sources.scratch import scratch_scope
from tests.support import assert_rows, get_executed_plan, run_sql

JOBS = find_jobs()
STATEMENTS = load_sql_statements()
EMPTY_INPUT_EXCLUDED_JOBS = {"approx_client_distinct_counts", "salvage_invoice_csv"}


@pytest.fixture(scope="module")
def runs(spark, request) -> dict[tuple[str, str], Future]:
    """Run the selected tests' jobs concurrently, since a single job on small tables leaves most cores idle."""

    def run_job(name: str, data_dir: str) -> tuple[DataFrame, list[Row]]:
        with scratch_scope():
            result = JOBS[name](spark, data_dir)
            return result, result.collect()

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if "runs" in test.fixturenames
    ]
    data_dirs = {
        params["tables"]: request.getfixturevalue(params["tables"])
        for params in selected_params
    }
    cases = [(params["name"], params["tables"]) for params in selected_params]
    with ThreadPoolExecutor(5) as pool:
        return {
            (name, tables): pool.submit(run_job, name, data_dirs[tables])
            for name, tables in cases
        }


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(runs, request, name, tables):
    columns, expected = run_sql(request.getfixturevalue(tables), STATEMENTS[name])
    result, rows = runs[name, tables].result()
    assert result.columns == columns
    assert_rows(rows, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_executed_plan(result)
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_reference_sql_returns_rows_for_edge_case_data(awkward_dir, name):
    assert run_sql(awkward_dir, STATEMENTS[name])[1]


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - STATEMENTS.keys() - EMPTY_INPUT_EXCLUDED_JOBS)
)
def test_jobs_without_reference_sql_return_no_rows_for_empty_input(runs, name, tables):
    _, rows = runs[name, tables].result()
    assert rows == []
