"""Tests comparing every query with its reference SQL on sample data, edge-case data and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from basinflow.operators.selection import UnknownBasinError
from basinflow.queries import all_queries
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_table,
    get_physical_plan,
    run_sql,
    get_reference_sql,
)

QUERIES = all_queries()
REQUIRES_NONEMPTY_INPUT = {"basin_series"}
CASES = [
    (name, folder)
    for name, query in QUERIES.items()
    for folder in (
        ("data_dir", "awkward_dir", "empty_dir")
        if get_reference_sql(query)
        else ("empty_dir",)
    )
    if folder != "empty_dir" or name not in REQUIRES_NONEMPTY_INPUT
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases in a thread pool, since one small query leaves most cores idle.

    The sample data exercises the plans for small lookup tables, and the edge-case data those for large ones.
    """
    large_data_session = spark.newSession()
    for option, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(option, value)

    def run_query(query, session, path):
        result_df = query(session, path)
        return result_df.toArrow(), get_physical_plan(result_df)

    def submit_case(name, folder):
        session = large_data_session if folder == "awkward_dir" else spark
        return pool.submit(
            run_query, QUERIES[name], session, request.getfixturevalue(folder)
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["folder"]): submit_case(**case) for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_query(request, results, name, folder):
    actual, plan = results.pop((name, folder)).result()
    if sql := get_reference_sql(QUERIES[name]):
        assert_same_table(actual, run_sql(sql, request.getfixturevalue(folder)))
        assert actual.num_rows > 0 or folder == "empty_dir"
    else:
        assert actual.num_rows == 0
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_basin_series_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(UnknownBasinError):
        QUERIES["basin_series"](spark, empty_dir)


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
