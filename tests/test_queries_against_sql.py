"""Tests that each query matches the result of its DuckDB reference SQL, where one is defined."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from jobloom.queries.catalog import all_queries
from tests.support import assert_equals_sql, executed_plans

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir) -> tuple[dict[str, Future], list[str]]:
    """Run the selected comparisons and return their futures and all executed plans.

    Comparisons run concurrently because small queries leave most cores idle.
    """

    def assert_query_matches_sql(name: str) -> None:
        assert_equals_sql(
            QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir
        )

    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    selected_names = dict.fromkeys(
        item.callspec.params.get("name") for item in module_tests
    )
    with executed_plans(spark) as plans, ThreadPoolExecutor(5) as pool:
        futures = {
            name: pool.submit(assert_query_matches_sql, name)
            for name in selected_names
            if name
        }
    return futures, plans


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    futures, _ = comparisons
    futures[name].result()


def test_query_plans_contain_no_unscalable_operators(comparisons):
    _, plans = comparisons
    assert [
        plan
        for plan in plans
        if any(operator in plan for operator in UNSCALABLE_OPERATORS)
    ] == []
