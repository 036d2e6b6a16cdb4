"""Regression tests comparing the reports with reference metrics for 6,000 orders.

Each test generates orders with the reference counts and sums, then checks the rates, shares, ranks and sort order.
"""

from decimal import Decimal

from lastleg.plans.bundle import build_bundle_reports
from lastleg.sources.inputs import default_cities
from tests.builders import make_df, make_order_group, values


def report(spark, name, rows):
    return values(
        build_bundle_reports(make_df(spark, rows), default_cities(spark))[name]
    )


def make_orders_with_totals(total, rate, revenue=0, **fields):
    rows = make_order_group(
        total, round(total * rate / 100), order_value_inr="0.00", **fields
    )
    rows[-1]["order_value_inr"] = Decimal(str(revenue))
    return rows


def test_headline_kpis_and_monthly_trend_match_reference(spark):
    expected_trend = [
        ("2026-03", 1529, 170, 434677.44, 11.12, None),
        ("2026-04", 1493, 144, 424807.27, 9.65, -2.3),
        ("2026-05", 1518, 124, 443617.26, 8.17, 4.4),
        ("2026-06", 1460, 130, 411809.84, 8.9, -7.2),
    ]
    rows = [
        row
        for month, total, _, revenue, rate, _ in expected_trend
        for row in make_orders_with_totals(
            total, rate, revenue, order_date=f"{month}-15", delivery_time_min="37.2"
        )
    ]
    assert report(spark, "monthly_trend", rows) == expected_trend
    assert report(spark, "headline_kpis", rows) == [
        (6000, 5432, 568, 9.47, 1714911.81, 315.71, 37.2)
    ]


def test_city_performance_matches_reference(spark):
    expected = [
        ("South", "Bengaluru", 1449, 10.21, 405475.89, 1),
        ("West", "Mumbai", 1049, 8.67, 300377.45, 2),
        ("North", "Delhi", 986, 9.74, 282762.98, 3),
        ("South", "Chennai", 715, 9.51, 210156.32, 4),
        ("South", "Hyderabad", 720, 7.5, 208434.4, 5),
        ("West", "Pune", 598, 9.53, 170010.96, 6),
        ("East", "Kolkata", 483, 11.18, 137693.81, 7),
    ]
    rows = [
        row
        for _, city, total, rate, revenue, _ in expected
        for row in make_orders_with_totals(total, rate, revenue, city=city)
    ]
    assert report(spark, "city_performance", rows) == expected


def test_cancellation_reasons_match_reference(spark):
    expected = [
        ("Customer Cancelled", 144, 25.4, 25.4),
        ("Weather Disruption", 120, 21.1, 46.5),
        ("Traffic Delay", 115, 20.2, 66.7),
        ("Restaurant Delay", 106, 18.7, 85.4),
        ("Delivery Partner Unavailable", 83, 14.6, 100.0),
    ]
    rows = [
        row
        for reason, count, *_ in expected
        for row in make_order_group(count, count, cancellation_reason=reason)
    ]
    assert report(spark, "cancellation_reasons", rows) == expected


def test_traffic_segments_match_reference(spark):
    expected = [
        ("Jam", 603, 18.57),
        ("High", 1472, 12.43),
        ("Medium", 2189, 7.04),
        ("Low", 1736, 6.85),
    ]
    rows = [
        row
        for level, total, rate in expected
        for row in make_orders_with_totals(total, rate, road_traffic_density=level)
    ]
    segments = report(spark, "rca_cancellations_by_segment", rows)
    assert [
        segment[1:] for segment in segments if segment[0] == "road_traffic_density"
    ] == expected


def test_overnight_hourly_volume_matches_reference(spark):
    expected = [
        (0, 51, 9.8),
        (1, 26, 3.85),
        (2, 20, 20.0),
        (3, 16, 18.75),
        (4, 27, 0.0),
        (5, 37, 5.41),
    ]
    rows = [
        row
        for hour, total, rate in expected
        for row in make_orders_with_totals(total, rate, order_time=f"{hour}:30:00")
    ]
    assert report(spark, "peak_hour_volume", rows) == expected


def test_delay_drivers_match_reference(spark):
    expected = [
        ("Jam", 3, 15, 56.7, 1),
        ("Jam", 2, 52, 56.2, 2),
        ("High", 3, 55, 52.1, 3),
        ("Jam", 1, 139, 49.2, 4),
        ("High", 2, 135, 47.4, 5),
        ("Medium", 3, 94, 46.4, 6),
        ("Jam", 0, 285, 46.0, 7),
        ("High", 1, 391, 42.5, 8),
        ("Low", 3, 62, 41.9, 9),
        ("Medium", 2, 220, 41.7, 10),
        ("High", 0, 708, 38.9, 11),
        ("Low", 2, 154, 38.9, 11),
        ("Medium", 1, 632, 37.9, 13),
        ("Low", 1, 530, 33.3, 14),
        ("Medium", 0, 1089, 33.0, 15),
        ("Low", 0, 871, 29.1, 16),
    ]
    rows = [
        row
        for traffic, deliveries, count, minutes, _ in expected
        for row in make_order_group(
            count,
            road_traffic_density=traffic,
            multiple_deliveries=deliveries,
            delivery_time_min=minutes,
        )
    ]
    assert report(spark, "delay_drivers", rows) == expected
