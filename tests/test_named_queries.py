"""Run each named query on typical, edge-case and empty tables; compare with its SQL, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from leadloom.catalog import get_named_queries
from leadloom.operators.key_filter import MAX_BROADCAST_SETTING
from leadloom.operators.skew import ROWS_PER_TASK_SETTING
from leadloom.sql_text import sql_files, render_sql
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_same_table, run_sql, session_settings, write_tables

QUERIES = get_named_queries()

# Treat the edge-case tables as large inputs: force hot keys and disable broadcast joins.
LARGE_TABLE_CONF = {
    ROWS_PER_TASK_SETTING: "8",
    MAX_BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module", params=["ordinary", "odd", "empty"])
def outcomes(request, spark, data_root, tmp_path_factory):
    """Yield the data directory and a future for each selected query, run in a small thread pool."""
    if request.param == "ordinary":
        data_dir = data_root / "sf0.01"
    else:
        rows_by_table = generate_edge_case_tables() if request.param == "odd" else {}
        data_dir = write_tables(tmp_path_factory.mktemp(request.param), rows_by_table)
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["outcomes"] == request.param
    ]

    def run_query(name):
        return QUERIES[name](spark, str(data_dir)).toArrow()

    with session_settings(spark, LARGE_TABLE_CONF if request.param == "odd" else {}):
        pool = ThreadPoolExecutor(4)
        yield data_dir, {
            name: pool.submit(run_query, name) for name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(outcomes, name):
    data_dir, futures = outcomes
    result = futures[name].result()
    if name in sql_files():
        assert_same_table(result, run_sql(render_sql(name), data_dir))
