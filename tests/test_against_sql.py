"""Check that every query with an exact result matches its reference SQL, including column types."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import QUERIES, REFERENCE_SQL, assert_matches_sql
from tests.sessions import (
    LARGE_DATA_SETTINGS,
    get_executed_plan,
    recorded_plans,
    with_settings,
)

SETTINGS_BY_BOOK = {
    "awkward_book": {
        **LARGE_DATA_SETTINGS,
        "spark.sql.session.timeZone": "America/Santiago",
    }
}


def compare(session, name, folder, original, settings):
    with with_settings(session, settings), recorded_plans(session) as plans:
        result_df = QUERIES[name](session, folder)
        plans.append(get_executed_plan(result_df))
        assert_matches_sql(result_df, original, REFERENCE_SQL[name])
    assert not any(
        operator in "".join(plans)
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""
    pool = ThreadPoolExecutor(4)

    def submit_comparison(name, book):
        folder, original = (
            request.getfixturevalue(fixture)
            for fixture in (book, book.removeprefix("snapshot_of_"))
        )
        return pool.submit(
            compare,
            spark.newSession(),
            name,
            folder,
            original,
            SETTINGS_BY_BOOK.get(book, {}),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    yield {
        (case["name"], case["book"]): submit_comparison(**case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("book", ["medium_book", "empty_book", "awkward_book"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, name, book):
    comparisons[name, book].result()
