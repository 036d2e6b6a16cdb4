"""Test queries on typical, edge-case and empty tables against their SQL specs and Python reference implementations."""

from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction
from functools import cache

import pytest

from lastleg.catalog import PACKAGES, discover_queries
from lastleg.specs import load_sql_spec
from tests.brute_force import REFERENCE_IMPLEMENTATIONS, load_tables
from tests.builders import with_floats
from tests.comparison import assert_same_rows

# Random samples, sketches and fitted models. Their values are checked in test_models.py and test_estimates.py.
QUERIES_WITHOUT_SQL = {
    "approx_active_partners",
    "approx_busiest_partners",
    "cancellation_rule_tree",
    "fill_missing_categories",
    "fill_missing_numbers",
    "fit_cancellation_odds",
    "fit_delivery_time_rules",
    "forecast_city_orders",
    "mix_adjusted_cancellation_rate",
    "partner_adjusted_delivery_time",
    "predict_cancellation",
    "predict_cancellation_reason",
    "predict_delivery_time",
    "sample_partners_for_audit",
}
QUERIES = [
    (package, name) for package in PACKAGES for name in discover_queries(package)
]

load_tables_cached = cache(load_tables)


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield result futures for the selected cases, run in a thread pool because each mostly waits on Spark."""

    def run_query(package, name, data_dir):
        result_df = discover_queries(package)[name](spark, data_dir)
        return result_df.dtypes, result_df.collect()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = {(case["name"], case["data"]): case for case in selected_params}.values()
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query,
            case["package"],
            case["name"],
            request.getfixturevalue(case["data"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "package, name", [query for query in QUERIES if query[1] in QUERIES_WITHOUT_SQL]
)
def test_query_without_sql_returns_finite_values(results, package, name, data):
    _, rows = results[name, data].result()

    assert rows or data == "empty_dir"
    assert all(
        abs(value) < float("inf")
        for row in rows
        for value in row
        if isinstance(value, float)
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize(
    "package, name",
    [query for query in QUERIES if query[1] in REFERENCE_IMPLEMENTATIONS],
)
def test_query_matches_reference_implementation(request, results, package, name, data):
    exact_rows = REFERENCE_IMPLEMENTATIONS[name](
        load_tables_cached(request.getfixturevalue(data))
    )
    expected = [
        [float(value) if isinstance(value, Fraction) else value for value in row]
        for row in exact_rows
    ]
    assert_same_rows(map(with_floats, results[name, data].result()[1]), expected)
