"""Tests that compare each built-in query with its reference SQL on messy and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from shoptrail import sql
from shoptrail.plans.index import discover_queries
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
# Queries checked against another query's SQL statement, ignoring any run_id column.
SQL_ALIASES = {
    "session_report_job": "session_report_figures",
    "page_conversion_job": "page_conversion",
    "area_top_products_job": "area_top_products",
}
EXACT_QUERIES = [
    name for name in QUERIES if sql.has_statement(name) or name in SQL_ALIASES
]
STREAMING_QUERIES = [name for name in EXACT_QUERIES if "stream" in name]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in EXACT_QUERIES]


@pytest.fixture(scope="module")
def folders(messy_dir, empty_dir, split_dir) -> dict[str, str]:
    return {"messy": messy_dir, "empty": empty_dir, "split": split_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, since each query uses only one core on tables this small."""

    def run_query(name: str, tables: str):
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["messy", "empty"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(results, folders, name, tables):
    result = results[name, tables].result()
    assert result.num_rows or tables == "empty"
    if "run_id" in result.column_names:
        assert len(result["run_id"].unique()) <= 1 and all(result["run_id"].to_pylist())
        result = result.drop_columns("run_id")
    assert_matches_sql(result, folders[tables], SQL_ALIASES.get(name, name))


@pytest.mark.parametrize("tables", ["split"])
@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_streaming_query_matches_reference_sql_with_out_of_order_files(
    results, folders, name, tables
):
    assert_matches_sql(
        results[name, tables].result(), folders[tables], SQL_ALIASES.get(name, name)
    )
