"""Test that each query returns the same rows as its reference SQL, where one exists."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module
from importlib.util import find_spec

import pytest

from fleetgrain.cli import get_named_queries
from tests.support import simulate_large_data, assert_same_rows, run_sql

QUERIES = get_named_queries()
# These need a looser tolerance: the SQL finds the Box-Cox lambda by comparing likelihoods,
# which are too flat near the maximum for higher precision.
LAMBDA_DEPENDENT_QUERIES = {
    "boxcox_lambda",
    "boxcox_labels",
    "boxcox_targets",
    "design_matrix",
}


def get_reference_sql(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_query(spark, name, data_dir):
    return QUERIES[name](spark, data_dir).toArrow()


@pytest.fixture(scope="module", params=["supplied", "odd and cut into pieces"])
def results(request, spark, data_root, odd_dir):
    """Return the data directory and a future for each selected query. Queries run concurrently to save time."""
    is_supplied = request.param == "supplied"
    data_dir = str(data_root / "sf0.01") if is_supplied else odd_dir
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [case["name"] for case in cases if case["results"] == request.param]
    with (
        nullcontext() if is_supplied else simulate_large_data(spark)
    ), ThreadPoolExecutor(6) as pool:
        return data_dir, {
            name: pool.submit(run_query, spark, name, data_dir) for name in query_names
        }


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    expected = run_sql(get_reference_sql(name), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(
        futures[name].result(),
        expected,
        1e-6 if name in LAMBDA_DEPENDENT_QUERIES else 1e-9,
    )
