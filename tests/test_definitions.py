"""Every query whose result SQL can state is held to that SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql
from tripmill.definitions import definition, has_definition
from tripmill.named_queries import get_named_queries

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_definition(name)]


@pytest.fixture(scope="module")
def results(spark, rough_dir, request):
    """The selected queries, run side by side: on small tables they mostly wait for Spark."""
    selected = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.originalname == test_query_matches_its_sql.__name__
    ]

    def run(name: str):
        return QUERIES[name](spark, rough_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run, name) for name in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(results, rough_dir, name):
    found = results[name].result()
    assert found.num_rows > 0
    assert_matches_sql(found, definition(name), rough_dir)


@pytest.mark.parametrize(
    "name",
    [
        "backfill_months",
        "check_raw_contract",
        "check_unique_key",
        "dim_date",
        "near_duplicate_trips",
        "stream_fact_upsert",
        "stream_load_raw",
        "top_demand",
        "truncate_and_reload",
        "vendor_rate_revenue_cube",
        "zone_travel_times",
    ],
)
def test_query_matches_its_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), definition(name), empty_dir)


def test_every_query_says_what_it_does():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
    assert [name for name in QUERIES if f"| `{name}` |" not in readme] == []
