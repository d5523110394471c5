"""Check that each query with reference SQL returns exactly the same rows as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from rationcast.queries.catalog import all_queries
from tests.comparison import assert_same_rows, run_sql


def _find_reference_sql(query) -> str | None:
    sql_module = f"{query.__module__}_sql"
    return find_spec(sql_module) and getattr(
        import_module(sql_module), query.__name__.upper(), None
    )


QUERIES = {
    name: query for name, query in all_queries().items() if _find_reference_sql(query)
}


@pytest.fixture(scope="module")
def answers(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' queries concurrently, since small jobs spend most time waiting."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    items = request.session.items
    selected_cases = [
        item.callspec.params for item in items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_query_matches_reference_sql(request, answers, folder, name):
    expected = run_sql(
        _find_reference_sql(QUERIES[name]), request.getfixturevalue(folder)
    )
    assert expected.num_rows > 0
    assert_same_rows(answers[name, folder].result(), expected)
