"""Compare every query that has an exact result with its DuckDB SQL reference implementation."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from innledger.plans.catalog import named_queries
from tests.comparing import assert_matches_sql
from tests.odd_tables import write_edge_case_tables


def _collect_queries_with_sql() -> dict[str, tuple]:
    queries = {}
    for name, plan in named_queries().items():
        module = f"{plan.__module__}_sql"
        if find_spec(module) and (
            sql := getattr(import_module(module), name.upper(), None)
        ):
            queries[name] = (plan, sql)
    return queries


QUERIES = _collect_queries_with_sql()


@pytest.fixture(scope="module")
def comparisons(
    request, spark, data_dir, tmp_path_factory
) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    dataset_dirs = {"generated": data_dir, "odd": tmp_path_factory.mktemp("odd")}
    write_edge_case_tables(dataset_dirs["odd"])

    def compare_query(name: str, dataset: str) -> None:
        plan, sql = QUERIES[name]
        assert_matches_sql(
            plan(spark, str(dataset_dirs[dataset])), sql, dataset_dirs[dataset]
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(compare_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["generated", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
