"""Tests that all jobs match their reference SQL, avoid costly operators and handle empty input."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from tests.support.awkward import EDGE_CASE_SETTINGS
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.plans import stored_plans
from yearbook.catalog import all_jobs
from yearbook.session import session_settings
from yearbook.statements import has_statement

JOBS_WITH_SQL = [name for name in all_jobs() if has_statement(name)]
FORBIDDEN_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


class JobResult(NamedTuple):
    rows: pa.Table
    plan: str


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected tests' jobs concurrently, since a single job leaves most cores idle."""

    def run_job(name, input_dir, session, settings):
        with session_settings(session, settings):
            result_df = all_jobs()[name](session, input_dir)
            return JobResult(
                result_df.toArrow(),
                "".join([*plans[session], get_physical_plan(result_df)]),
            )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    with stored_plans() as plans:
        yield {
            (params["name"], params["tables"]): pool.submit(
                run_job,
                params["name"],
                request.getfixturevalue(params["tables"]).dir,
                spark.newSession(),
                EDGE_CASE_SETTINGS if params["tables"] == "awkward" else {},
            )
            for params in (item.callspec.params for item in selected_tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["given", "awkward"])
def test_job_matches_reference_sql_without_forbidden_operators(
    request, outcomes, tables, name
):
    rows, plan = outcomes[name, tables].result()
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
    assert_same_rows(rows, request.getfixturevalue(tables).stated(name))


@pytest.mark.parametrize("name", all_jobs())
@pytest.mark.parametrize("tables", ["empty"])
def test_job_handles_empty_input_without_forbidden_operators(
    empty, outcomes, tables, name
):
    rows, plan = outcomes[name, tables].result()
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
    if name in JOBS_WITH_SQL:
        assert_same_rows(rows, empty.stated(name), may_be_empty=True)
