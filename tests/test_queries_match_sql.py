"""Tests that every query with a reference SQL statement matches that statement's schema and rows."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import playtrace.queries
from playtrace.sources.logs import LOG_SCHEMAS
from tests.awkward_logs import add_edge_case_rows
from tests.rows import to_multiset, append_log_file, connect_duckdb


def _collect_query_sql_pairs() -> dict[str, tuple]:
    """Map each query name to its function and the matching constant in the sibling SQL module."""
    pairs = {}
    for module_info in pkgutil.iter_modules(
        playtrace.queries.__path__, "playtrace.queries."
    ):
        if module_info.name.endswith("_sql") and not module_info.name.endswith(
            "common_sql"
        ):
            statements = vars(importlib.import_module(module_info.name))
            module = importlib.import_module(module_info.name.removesuffix("_sql"))
            for name, query in inspect.getmembers(module, inspect.isfunction):
                is_query = query.__module__ == module.__name__ and not name.startswith(
                    "_"
                )
                if is_query and name.upper() in statements:
                    pairs[name] = query, statements[name.upper()]
    return pairs


QUERIES = _collect_query_sql_pairs()
# Floating-point rounding makes a sum of square roots depend on summation order.
APPROXIMATE_MATCH_QUERIES = {"player_movement_profiles"}


@pytest.fixture(scope="module")
def folders(sample_logs, tmp_path_factory):
    """Create two log directories: the smallest sample plus edge-case rows, and empty logs."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    for log in LOG_SCHEMAS:
        append_log_file(
            edge_case_dir,
            log,
            pq.read_table(sample_logs / "sf0.001" / f"{log}.parquet").to_pylist(),
        )
        append_log_file(empty_dir, log, [])
    add_edge_case_rows(edge_case_dir)
    return {"awkward": edge_case_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since scheduling overhead dominates on inputs this small."""

    def run_query(name, logs):
        return QUERIES[name][0](spark.newSession(), str(folders[logs])).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["logs"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("logs", ["awkward", "empty"])
def test_query_matches_sql(name, logs, folders, results):
    expected = connect_duckdb(folders[logs]).sql(QUERIES[name][1]).to_arrow_table()
    actual = results[name, logs].result()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    if name in APPROXIMATE_MATCH_QUERIES:
        expected_approx = [
            tuple(
                pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
                for value in row
            )
            for row in sorted(to_multiset(expected).elements())
        ]
        assert sorted(to_multiset(actual).elements()) == expected_approx
    else:
        assert to_multiset(actual) == to_multiset(expected)
