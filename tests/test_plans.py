"""Tests for each plan on realistic, edge-case and empty tables, compared with reference SQL where available."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from quadflow.plans import sql
from quadflow.plans.catalog import PLANS
from tests.comparison import assert_matches_sql
from tests.sessions import LARGE_SCALE_SETTINGS, create_session

# Maps each case to its input tables fixture and Spark session settings.
CASES = {
    "sample": ("sample", {}),
    "awkward_as_if_large": ("awkward", LARGE_SCALE_SETTINGS),
    "empty": ("empty", {}),
}


@pytest.fixture(scope="module")
def runs(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since query planning dominates runtime on small tables."""

    def run_plan(name: str, tables: str, settings: dict[str, str]) -> int:
        result_df = PLANS[name](create_session(spark, settings), tables)
        return (
            assert_matches_sql(result_df, name, tables)
            if name in sql.list_sql_plans()
            else len(result_df.collect())
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for parameters in selected_cases:
        fixture_name, settings = CASES[parameters["case"]]
        future = pool.submit(
            run_plan,
            parameters["name"],
            request.getfixturevalue(fixture_name),
            settings,
        )
        futures[parameters["name"], parameters["case"]] = future
    yield futures
    pool.shutdown(cancel_futures=True)


def test_every_sql_statement_has_matching_plan():
    assert set(sql.list_sql_plans()) <= set(PLANS)
