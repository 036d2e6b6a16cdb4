"""Tests for city-versus-network gap attribution and column drift between stored orders and a new export."""

from functools import cache
from itertools import permutations
from statistics import fmean

import pytest

from lastleg.diagnostics.attribution import EFFECTS, city_gap_attribution
from lastleg.quality.drift import COMPARED_COLUMNS, column_drift
from tests.builders import make_df, make_order_group, order


def test_effects_match_brute_force_shapley_values(spark):
    orders = [
        *make_order_group(5, 1),
        *make_order_group(
            4,
            3,
            road_traffic_density="Jam",
            weather_conditions="Fog",
            delivery_time_min="55.5",
        ),
        *make_order_group(
            2, 0, weather_conditions=None, multiple_deliveries=2, delivery_time_min=None
        ),
        *make_order_group(
            3,
            1,
            city="Delhi",
            road_traffic_density="Jam",
            festival="Yes",
            delivery_time_min="48.0",
        ),
        *make_order_group(
            6, 1, city="Delhi", weather_conditions=None, delivery_time_min="21.0"
        ),
        *make_order_group(
            2, 0, city="Delhi", multiple_deliveries=2, delivery_time_min="40.0"
        ),
        *make_order_group(2, 2, city="Goa"),
    ]
    timed_orders = [
        row
        for row in orders
        if row["order_status"] == "Delivered" and row["delivery_time_min"]
    ]
    observations = {
        "cancellation_rate_pct": [
            (row, 100 * (row["order_status"] == "Cancelled")) for row in orders
        ],
        "delivery_time_min": [
            (row, float(row["delivery_time_min"])) for row in timed_orders
        ],
    }

    @cache
    def conditional_expectation(city, measure, factors):
        def peer_mean(row):
            return fmean(
                value
                for peer, value in observations[measure]
                if all(peer[name] == row[name] for name in factors)
            )

        return fmean(
            peer_mean(row) for row, _ in observations[measure] if row["city"] == city
        )

    def shapley_value(city, measure, factor):
        coalitions = [
            ordering[: ordering.index(factor)]
            for ordering in permutations(EFFECTS.values())
        ]
        return fmean(
            conditional_expectation(city, measure, (*factors, factor))
            - conditional_expectation(city, measure, factors)
            for factors in coalitions
        )

    rows = city_gap_attribution(make_df(spark, orders)).collect()
    assert len(rows) == 5, "Goa has no delivery time"
    for (
        city,
        measure,
        order_count,
        city_value,
        network_value,
        *effects,
        unexplained,
    ) in rows:
        city_observations = [
            value for row, value in observations[measure] if row["city"] == city
        ]
        assert (order_count, city_value) == pytest.approx(
            (len(city_observations), fmean(city_observations))
        )
        assert network_value == pytest.approx(
            conditional_expectation(city, measure, ())
        )
        assert effects == pytest.approx(
            [shapley_value(city, measure, factor) for factor in EFFECTS.values()],
            abs=1e-10,
        )
        assert sum(effects) + unexplained == pytest.approx(
            city_value - network_value, abs=1e-10
        )


@pytest.mark.parametrize("large", [False, True])
def test_drift_for_string_numeric_and_all_null_columns(request, spark, large):
    if large:
        request.getfixturevalue("as_if_large")

    def make_orders_df(cities, ages, **fields):
        return make_df(
            spark,
            [
                order(city=city, delivery_person_age=age, **fields)
                for city, age in zip(cities, ages)
            ],
        )

    stored_df = make_orders_df(
        ["Pune", "Pune", "Pune", "Delhi", ""], [20, 30, 30, 40, None], distance_km=None
    )
    new_df = make_orders_df(
        ["Pune", "pune", "Delhi", "Delhi"], [19, 35, 40, 41], payment_type=None
    )
    drift = {
        name: tuple(metrics)
        for name, *metrics in column_drift(stored_df, new_df).collect()
    }

    assert drift.keys() == set(COMPARED_COLUMNS)
    assert drift["city"] == (4, 1, 4, 0, 1, 0.5)
    assert drift["delivery_person_age"] == (4, 1, 4, 0, 2, 0.5)
    assert drift["distance_km"] == (0, 5, 4, 0, 4, None)
    assert drift["payment_type"] == (5, 0, 0, 4, 0, None)
    assert drift["cancellation_reason"] == (0, 5, 0, 4, 0, None)
    assert drift["order_value_inr"] == (5, 0, 4, 0, 0, 0)
