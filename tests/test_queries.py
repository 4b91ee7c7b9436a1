"""Run queries on sample, edge-case and empty tables, checking reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pytest

from tests.compare import assert_matches_sql
from tests.tables import write_edge_case_tables, write_empty_tables
from tillroll import plain_sql
from tillroll.registry import all_queries

# The CSV load reads raw input files rather than tables, so it is tested separately.
QUERIES = {
    name: query for name, query in all_queries().items() if name != "store_csv_load"
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def checks(request, spark, spread_spark, sample_dir, tmp_path_factory):
    """Check the selected queries concurrently on one dataset and yield futures by query name."""
    dataset = request.param
    tmp_dir = tmp_path_factory.mktemp(dataset)
    if dataset == "awkward":
        write_edge_case_tables(tmp_dir)
    elif dataset == "empty":
        write_empty_tables(tmp_dir)
    session = spread_spark if dataset == "awkward" else spark
    data_dir = sample_dir if dataset == "sample" else str(tmp_dir)

    # Publish queries share table names within a session, so they must run serially.
    publish_lock = Lock()

    def check_query(name: str) -> None:
        if plain_sql.has_sql_statement(name):
            with publish_lock if name.startswith("publish") else nullcontext():
                result = QUERIES[name](session, data_dir)
            row_count = assert_matches_sql(
                result, plain_sql.load_sql_statement(name), data_dir
            )
            assert row_count > 0 or dataset != "sample"
        elif dataset != "sample":
            assert QUERIES[name](session, data_dir).collect() or dataset == "empty"

    selected_tests = {item.name for item in request.session.items}
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(check_query, name)
        for name in QUERIES
        if f"test_query[{dataset}-{name}]" in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name):
    checks[name].result()
