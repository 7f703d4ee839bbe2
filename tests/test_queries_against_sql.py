"""Check that every query with reference SQL returns the same columns, types and rows as DuckDB."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from georec.queries.registry import all_queries
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_matches_sql

QUERIES = all_queries()


def get_reference_sql(query_name):
    sql_module_name = f"{QUERIES[query_name].__module__}_sql"
    if not importlib.util.find_spec(sql_module_name):
        return None
    return getattr(importlib.import_module(sql_module_name), query_name.upper(), None)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, tmp_path_factory):
    """Yield a future per selected test, run in a thread pool since each leaves most cores idle."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(edge_case_dir)
    dataset_dirs = {"realistic": data_dir, "awkward": str(edge_case_dir)}

    def compare(name, tables):
        result_df = QUERIES[name](spark, dataset_dirs[tables])
        assert_matches_sql(result_df, get_reference_sql(name), dataset_dirs[tables])

    selected_tests = [
        item for item in request.session.items if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "awkward"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node.name].result()
