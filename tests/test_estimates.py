"""Tests that sketches, samples and random imputation stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from statistics import NormalDist

import numpy as np
import pytest

from lastleg.models import imputation
from lastleg.plans.queries import approx_active_partners
from lastleg.reports import partners
from lastleg.sources.inputs import read_orders
from tests.builders import make_df, order, read_rows, values


def generate_orders(spark, count, **expressions):
    """Generate ``count`` copies of a valid order with unique IDs, overriding columns with SQL over row number ``n``."""
    copies_df = make_df(spark, [order()]).selectExpr(
        "*", f"explode(sequence(1, {count})) as n"
    )
    expressions = {"order_id": "concat('N', n)", **expressions}
    return copies_df.selectExpr(
        *(
            f"cast({expressions.get(name, name)} as {dtype}) as {name}"
            for name, dtype in copies_df.dtypes
        )
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_estimates_active_partners_for_every_grouping_set(request, spark, data):
    data_dir = request.getfixturevalue(data)
    ids_by_group = defaultdict(list)
    for row in read_rows(data_dir, "delivery_orders"):
        city = row["city"]
        month = f"{row['order_date']:%Y-%m}"
        for key in (
            ("city_month", city, month),
            ("city", city, None),
            ("month", None, month),
            ("all", None, None),
        ):
            ids_by_group[key].append(row["delivery_person_id"])

    estimates = {
        row[:3]: row[3:] for row in values(approx_active_partners(spark, data_dir))
    }

    assert estimates == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.05, abs=2))
        for key, ids in ids_by_group.items()
    }


def test_daily_sketches_stay_small_and_merge_at_high_cardinality(spark):
    orders = generate_orders(
        spark,
        150_000,
        delivery_person_id="n % 100001",
        order_date="date '2026-03-01' + n % 2",
    )
    sketches = partners.daily_partner_sketches(orders)
    assert max(map(len, values(sketches, "partner_sketch"))) < 17_000
    estimates = values(partners.estimate_active_partners(sketches), "approx_partners")
    assert estimates == [pytest.approx(100_001, rel=0.05)] * 4


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, sample_dir
):
    partner_id_expr = "case when n % 50 = 0 then 'two percent' when n % 101 = 1 then 'under one' else string(n) end"
    synthetic_orders = generate_orders(
        spark, 100_000, delivery_person_id=partner_id_expr
    )
    orders = read_orders(spark, sample_dir).unionByName(
        synthetic_orders.drop("n").repartition(5)
    )
    exact_counts = Counter(
        values(
            orders.filter("order_status = 'Delivered'"), "city", "delivery_person_id"
        )
    )
    city_totals = Counter(city for city, _ in exact_counts.elements())

    actual = {
        row[:2]: row[2:] for row in values(partners.heavy_hitter_partners(orders))
    }

    heavy_hitters = {
        key for key, count in exact_counts.items() if 50 * count >= city_totals[key[0]]
    }
    assert ("Pune", "two percent") in heavy_hitters and actual.keys() >= heavy_hitters
    for key, (deliveries, estimate) in actual.items():
        assert deliveries == city_totals[key[0]]
        assert (
            exact_counts[key] >= 0.01 * deliveries
            and abs(estimate - exact_counts[key]) <= 0.005 * deliveries
        )


def test_sample_is_uniform_and_depends_only_on_distinct_partners(spark, sample_dir):
    counts = Counter(
        row["delivery_person_id"] for row in read_rows(sample_dir, "delivery_orders")
    )
    sample = dict(
        values(
            partners.sample_partners(read_orders(spark, sample_dir)),
            "delivery_person_id",
            "total_orders",
        )
    )

    assert len(sample) == 50 and sample.items() <= counts.items()
    for ranking in (
        sorted(counts),
        sorted(counts, key=lambda partner_id: (counts[partner_id], partner_id)),
    ):
        assert 10 <= len(sample.keys() & ranking[: len(ranking) // 2]) <= 40
    one_order_per_partner = make_df(
        spark, [order(delivery_person_id=partner_id) for partner_id in sorted(counts)]
    )
    assert set(
        values(partners.sample_partners(one_order_per_partner), "delivery_person_id")
    ) == set(sample)


def test_imputed_categories_match_weights_and_are_independent(spark):
    size = 20_000
    imputed_df = imputation.fill_missing_categories(
        generate_orders(
            spark, size, road_traffic_density="null", weather_conditions="null"
        )
    )
    pair_counts = Counter(
        values(
            imputed_df.filter("traffic_filled and weather_filled"),
            "road_traffic_density",
            "weather_conditions",
        )
    )

    assert pair_counts.total() == size
    for traffic, traffic_weight in imputation.TRAFFIC_WEIGHTS.items():
        for weather, weather_weight in imputation.WEATHER_WEIGHTS.items():
            prob = traffic_weight * weather_weight / 10_000
            assert abs(
                pair_counts[traffic, weather] - size * prob
            ) <= 2 + 5 * math.sqrt(size * prob * (1 - prob))


def test_imputed_numbers_match_expected_distributions(spark):
    size = 20_000
    # Map each column to (min, max, CDF), with the CDF adjusted for truncation or rounding.
    expected = {
        "delivery_person_age": (18, 55, lambda age: NormalDist(29, 6).cdf(age + 1)),
        "delivery_person_rating": (
            2.5,
            5,
            lambda rating: NormalDist(4.4, 0.35).cdf(rating + 0.05),
        ),
        "distance_km": (0.8, 25, lambda km: 1 - math.exp(-(km + 0.005 - 0.8) / 4.5)),
    }
    imputed_df = imputation.fill_missing_numbers(
        generate_orders(spark, size, **dict.fromkeys(expected, "null"))
    )
    samples = np.array(values(imputed_df.filter("filled_fields = 3"), *expected)).T

    assert np.abs(np.corrcoef(samples) - np.eye(3)).max() < 0.03
    for column, (low, high, cdf) in zip(samples, expected.values()):
        assert len(column) == size and column.min() >= low and column.max() <= high
        for value in np.unique(column[column < high]):
            assert abs((column <= value).mean() - cdf(value)) <= 3 / math.sqrt(size)


def test_imputation_preserves_non_null_values(spark):
    orders = make_df(
        spark,
        [
            order(
                weather_conditions="",
                road_traffic_density="jam",
                distance_km="-1.00",
                delivery_person_age=0,
            )
        ],
    )
    imputed_df = imputation.fill_missing_numbers(
        imputation.fill_missing_categories(orders)
    )
    assert values(imputed_df) == [(*values(orders)[0], False, False, 0)]
