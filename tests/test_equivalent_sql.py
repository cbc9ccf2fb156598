"""Test every query that has an exact result against its equivalent reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playerpulse.operators.joins import BROADCAST_ROWS_SETTING
from playerpulse.queries import equivalent_sql, named_queries
from tests.support import assert_same_table, get_data_dir, run_sql

QUERIES = named_queries()
SQL = equivalent_sql()

# Run the edge-case tables through the large-data code paths, in a time zone with daylight saving time.
STRESS_SETTINGS = {
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="module")
def folders(awkward_dir):
    return {"typical": get_data_dir("sf0.01"), "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since query planning dominates the runtime on small tables."""

    def run_query(name: str, tables: str):
        session = spark.newSession()
        for setting in STRESS_SETTINGS.items() if tables == "awkward" else ():
            session.conf.set(*setting)
        return QUERIES[name](session, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("tables", ["typical", "awkward"])
def test_query_matches_sql(results, folders, name, tables):
    assert_same_table(
        results[name, tables].result(), run_sql(SQL[name], folders[tables])
    )
