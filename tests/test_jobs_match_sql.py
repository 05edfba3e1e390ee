"""Check each exact job against its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.building import LARGE_SCALE_CONF
from tests.comparing import assert_matches_sql, get_physical_plan
from tillmark.catalog import discover_jobs
from tillmark.expected import load_expected_sql

JOBS = discover_jobs()
JOBS_WITH_EXPECTED_SQL = [name for name, job in JOBS.items() if load_expected_sql(job)]
CONF_BY_DATASET = {
    "sample_shop": {},
    "awkward_shop": LARGE_SCALE_CONF,
    "empty_shop": {},
}


def check_job(session, name: str, data_dir: str, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        session.conf.set(key, value)
    result = JOBS[name](session, data_dir)

    assert_matches_sql(result, JOBS[name], data_dir)
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in get_physical_plan(result)


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected checks on four threads, with a separate SparkSession for each check."""
    selected = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, dataset): pool.submit(
            check_job,
            spark.newSession(),
            name,
            request.getfixturevalue(dataset),
            CONF_BY_DATASET[dataset],
        )
        for name, dataset in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", CONF_BY_DATASET)
@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_expected_sql(checks, name, tables):
    checks[name, tables].result()


@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - {*JOBS_WITH_EXPECTED_SQL, "profile_table"})
)
def test_approximate_job_returns_no_rows_for_empty_input(spark, empty_shop, name):
    assert JOBS[name](spark, empty_shop).collect() == []
