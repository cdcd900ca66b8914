"""Check that every job expressible in SQL returns the same rows as its reference query."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from stayfold.crosscheck import build_standalone_sql, statements
from stayfold.jobs import JOBS
from stayfold.operators.skew import ROWS_PER_TASK_SETTING
from stayfold.sources.tables import REWRITE_BYTES_SETTING
from tests.marketplace import EdgeCaseMarketplace, copy_inputs, write_inputs
from tests.support import (
    RESULT_TYPES,
    ExpectedResults,
    assert_result_types,
    diff_tables,
    get_physical_plan,
)

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in statements()]
# Training and warehouse load jobs have their output schemas checked in their own tests.
OTHER_TYPED_JOBS = [
    name
    for name in RESULT_TYPES
    if name not in JOBS_WITH_REFERENCE_SQL
    and not re.search("train|backtest|_run$", name)
]

# These settings exercise the large-table code paths with only a few hundred rows.
LARGE_SCALE_SETTINGS = {
    ROWS_PER_TASK_SETTING: "50",
    REWRITE_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class CrosscheckCase(NamedTuple):
    results: dict[str, Future]
    expected: ExpectedResults


@pytest.fixture(scope="module", params=["supplied", "awkward"])
def trial(request, spark, small_data, tmp_path_factory) -> Iterator[CrosscheckCase]:
    """Run the selected jobs concurrently on the sample data or on generated edge-case data."""
    session, data_dir = spark.newSession(), small_data
    if request.param == "awkward":
        edge_case_dir = tmp_path_factory.mktemp("awkward")
        copy_inputs(small_data, edge_case_dir, ["model_versions"])
        data_dir = write_inputs(edge_case_dir, **EdgeCaseMarketplace(1).tables())
        for name, value in LARGE_SCALE_SETTINGS.items():
            session.conf.set(name, value)

    def run_job(name: str) -> tuple:
        result_df = JOBS[name](session, data_dir)
        return result_df.toArrow(), get_physical_plan(result_df), result_df.dtypes

    callspecs = [getattr(item, "callspec", None) for item in request.session.items]
    job_names = [
        c.params["job"]
        for c in callspecs
        if c and c.params.get("trial") == request.param
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield CrosscheckCase(
        {name: pool.submit(run_job, name) for name in job_names},
        ExpectedResults(data_dir),
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql_without_cross_joins(trial, job):
    actual, plan, dtypes = trial.results[job].result()
    if job in RESULT_TYPES:
        assert_result_types(job, dtypes)
    assert diff_tables(actual, trial.expected[job]) == ""
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", OTHER_TYPED_JOBS)
def test_job_without_reference_sql_has_expected_schema(spark, small_data, job):
    assert_result_types(job, JOBS[job](spark, small_data).dtypes)


def test_standalone_sql_includes_dependencies(small_data, expected):
    actual = ExpectedResults(small_data).query(
        build_standalone_sql("quality_scorecard")
    )
    assert actual.num_rows == 82
    assert diff_tables(actual, expected["quality_scorecard"]) == ""
