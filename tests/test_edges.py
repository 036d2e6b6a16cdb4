"""Query edge cases with hand-computed expected results: thresholds, ties, nulls and empty groups."""

from datetime import date

import pytest

from lastleg.catalog import get_all_queries
from tests.builders import (
    CSV_HEADER,
    cancelled,
    csv_line,
    make_order_group,
    order,
    values,
    write_tables,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_query(name, rows, table="delivery_orders"):
        return values(
            get_all_queries()[name](
                spark, write_tables(tmp_path_factory.mktemp(name), {table: rows})
            )
        )

    return run_query


def test_driver_strength_returns_one_row_per_dimension(run):
    null_fields = {"payment_type": None, "vehicle_condition": None}
    rows = (
        make_order_group(20, 10, city="B", **null_fields)
        + make_order_group(20, 10, city="A", **null_fields)
        + make_order_group(10, 10, city="C", **null_fields)
    )
    strengths = {row[0]: row[1:] for row in run("cancellation_driver_strength", rows)}

    assert len(strengths) == 9
    assert (
        strengths["payment_type"]
        == strengths["vehicle_condition"]
        == (0, None, None, None, None)
    )
    assert strengths["festival"] == (1, None, None, "No", 60)
    assert strengths["city"] == pytest.approx((3, 25 / 3, 6**-0.5, "A", 50))
    assert [row[1:] for row in run("cancellation_driver_strength", [])] == [
        (0, None, None, None, None)
    ] * 9


def test_segment_search_requires_at_least_20_orders_and_2x_lift(run):
    rows = (
        make_order_group(20, 6, city="At")
        + make_order_group(19, 12, city="Few")
        + make_order_group(21, 6, city="Below")
        + make_order_group(120, 0)
    )
    rows += make_order_group(20, 6, weather_conditions=None)
    # Expect 16 segments: the city alone, and combined with any one or two of the five conditions its orders all share.
    assert [(row[0], *row[6:]) for row in run("cancellation_segment_search", rows)] == [
        ("At", 20, 6, 30, 2)
    ] * 16
    assert run("cancellation_segment_search", make_order_group(40)) == []


def test_drill_down_breaks_ties_by_column_and_value_and_stops_without_excess_cancellations(
    run,
):
    rows = (
        make_order_group(20, 10, city="B")
        + make_order_group(20, 10, city="A", festival="Yes")
        + make_order_group(40)
    )
    assert run(
        "cancellation_drill_down",
        rows + make_order_group(30, 3, order_date="2026-04-01"),
    ) == [("2026-03", 1, "city", "A", 20, 10, 5)]


def test_spike_detection_uses_28_day_lookback_window(run):
    cases = {
        "Twice": (29, 20, 4),
        "Less": (29, 21, 4),
        "Few": (29, 19, 19),
        "Late": (30, 20, 20),
    }
    rows = []
    for city, (day, total, cancellations) in cases.items():
        rows += make_order_group(
            20, 2, city=city, order_date="2026-03-01"
        ) + make_order_group(
            total, cancellations, city=city, order_date=f"2026-03-{day}"
        )
    actual = {
        row[0]: row[4:]
        for row in run("cancellation_spike_days", rows)
        if row[1] > date(2026, 3, 1)
    }
    assert actual == {
        "Twice": (20, 10, True),
        "Less": (20, 10, False),
        "Few": (20, 10, False),
        "Late": (0, None, False),
    }


def test_rate_change_decomposition_handles_added_and_removed_segments(run):
    may = {"order_date": "2026-05-01"}
    rows = make_order_group(10, 1) + make_order_group(10, 4, weather_conditions="Fog")
    rows += make_order_group(30, 6, **may) + make_order_group(
        10, 8, weather_conditions=None, **may
    )
    by_weather = [
        row
        for row in run("cancellation_rate_change_split", rows)
        if row[:2] == ("2026-05", "weather_conditions")
    ]
    assert_same_rows(
        (row[2:] for row in by_weather),
        [("Sunny", 2.5, 7.5), ("Fog", -20.0, 0.0), (None, 20.0, 0.0)],
    )


def test_revenue_change_decomposes_into_volume_fulfilment_and_value(run):
    may = {"order_date": "2026-05-01"}
    rows = (
        make_order_group(4, 2)
        + make_order_group(8, 2, order_value_inr="110.00", **may)
        + [cancelled(city="New"), order(city="New", **may)]
    )
    assert sorted(run("revenue_change_split", rows)) == [
        ("New", "2026-05", 100, 0, 100, 0),
        ("Pune", "2026-05", 460, 200, 200, 60),
    ]


def test_heatmap_returns_full_grid_with_nulls_below_20_orders(run):
    rows = (
        make_order_group(20, 1)
        + make_order_group(19, 19, weather_conditions="Fog")
        + make_order_group(30, 30, road_traffic_density=None)
    )
    rows += make_order_group(
        32, 1, road_traffic_density="Jam", weather_conditions="Sandstorms"
    )
    assert run("traffic_weather_heatmap", rows) == [
        (1, "Low", 5, *[None] * 5),
        (2, "Medium", *[None] * 6),
        (3, "High", *[None] * 6),
        (4, "Jam", *[None] * 5, 3.13),
    ]


def test_inactive_cohort_has_zero_retention(run):
    partner_months = [("A", "01"), ("A", "01"), ("B", "01"), ("A", "03"), ("C", "02")]
    rows = [
        order(delivery_person_id=partner_id, order_date=f"2026-{month}-28")
        for partner_id, month in partner_months
    ]
    assert sorted(run("partner_retention", rows)) == [
        ("2026-01", 0, 2, 2, 100, 1.5),
        ("2026-01", 1, 2, 0, 0, None),
        ("2026-01", 2, 2, 1, 50, 1),
        ("2026-02", 0, 1, 1, 100, 1),
        ("2026-02", 1, 1, 0, 0, None),
    ]


def test_distance_band_lower_bound_and_45_minute_on_time_limit_are_inclusive(run):
    trips = [
        ("0.00", "45.0"),
        ("1.99", "45.1"),
        ("2.00", "10.0"),
        ("-1.00", "10.0"),
        (None, "10.0"),
        ("9.00", None),
    ]
    rows = [
        order(distance_km=km, delivery_time_min=minutes) for km, minutes in trips
    ] + [cancelled(delivery_time_min=5)]
    assert sorted(run("on_time_by_distance", rows)) == [
        ("Pune", 0, 2, 50, 50),
        ("Pune", 2, 1, 100, 66.67),
    ]


def test_scenario_impact_counts_only_affected_orders(run):
    jam = {"road_traffic_density": "Jam"}
    rows = [
        order(multiple_deliveries=1),
        order(multiple_deliveries=3),
        order(**jam),
        order(distance_km=None, **jam),
    ]
    assert sorted(
        run("scenario_impact", [*rows, order(festival="Yes", distance_km="99.00")])
    ) == [
        ("one_other_delivery_at_most", "Pune", 1, 0.03, 3, 9),
        ("routed_around_jams", "Pune", 2, 0.1, 10, 7),
        ("staffed_for_festivals", "Pune", 1, 0.06, 6, 0),
    ]


def test_cancellation_rates_by_weather_match_published_figures(run):
    # Each entry is (weather, order count, cancellation count, published rate).
    season_stats = [
        ("Stormy", 572, 101, 17.66),
        ("Sandstorms", 307, 47, 15.31),
        ("Fog", 611, 67, 10.97),
        ("Sunny", 2267, 187, 8.25),
        ("Cloudy", 1445, 113, 7.82),
        ("Windy", 798, 53, 6.64),
    ]
    rows = [
        row
        for weather, total, cancellations, _ in season_stats
        for row in make_order_group(total, cancellations, weather_conditions=weather)
    ]
    assert run("cancellations_by_weather", rows) == [
        (weather, total, rate) for weather, total, _, rate in season_stats
    ]


def test_load_audit_counts_each_data_line_in_exactly_one_category(run):
    # The bad lines are synthetic. An invalid record does not make a later record with the same ID a duplicate.
    valid_line = csv_line(order(order_id="A"))
    invalid_line = csv_line(order(order_id="B", order_time="24:00:00"))
    files = {
        1: [CSV_HEADER, invalid_line, valid_line, "", CSV_HEADER, valid_line],
        2: [
            CSV_HEADER.replace("festival", "other"),
            f" {valid_line}",
            csv_line(cancelled(order_id="B", order_value_inr="0.505")),
        ],
        3: ['"broken', valid_line],
        4: [CSV_HEADER],
    }
    lines = [
        {"file_id": f, "line_no": n, "line_text": text}
        for f, texts in files.items()
        for n, text in enumerate(texts)
    ]
    assert sorted(run("load_audit_by_file", lines, "order_csv_lines")) == [
        (1, 5, 1, 2, 1, 1, 100, 0),
        (2, 2, 0, 0, 1, 1, 0.51, 1),
        (3, 1, 1, 0, 0, 0, 0, 20),
        (4, 0, 0, 0, 0, 0, 0, 0),
    ]
