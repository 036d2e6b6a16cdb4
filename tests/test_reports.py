"""Tests for reports, using hand-built orders with known expected results."""

from datetime import date

from pyspark.sql import functions as F

from lastleg.reports import capacity, dashboard, detail, kpi, root_cause, sales
from lastleg.sources.inputs import default_cities, read_orders
from tests.builders import cancelled, make_df, make_order_group, order, values
from tests.comparison import assert_same_rows


def test_rates_round_half_up(spark):
    orders_df = make_df(
        spark,
        make_order_group(32, 1, road_traffic_density="Low")
        + make_order_group(160, 23, road_traffic_density="Jam"),
    )
    assert values(root_cause.cancellations_by_traffic(orders_df)) == [
        ("Jam", 160, 23, 14.38),
        ("Low", 32, 1, 3.13),
    ]


def test_breakdowns_sum_to_headline_kpis_regardless_of_partitioning(spark, awkward_dir):
    orders_df = read_orders(spark, awkward_dir)
    shuffled_df = orders_df.repartition(13)
    headline = (
        kpi.headline_kpis(orders_df).select("total_orders", "revenue_inr").first()
    )

    for breakdown_df in (
        kpi.monthly_trend(shuffled_df),
        dashboard.city_table(shuffled_df, default_cities(spark)),
    ):
        assert (
            breakdown_df.agg(F.sum("total_orders"), F.sum("revenue_inr")).first()
            == headline
        )


def test_headline_revenue_and_delivery_time_use_delivered_orders_only(spark):
    rows = [
        order(order_value_inr="0.10", delivery_time_min="20.0"),
        order(order_value_inr="0.20", delivery_time_min="30.0"),
        order(order_value_inr="0.00", delivery_time_min=None),
        cancelled(delivery_time_min="500.0"),
    ]
    assert values(kpi.headline_kpis(make_df(spark, rows))) == [
        (4, 3, 1, 25, 0.3, 0.1, 25)
    ]
    assert values(kpi.headline_kpis(make_df(spark, []))) == [
        (0, 0, 0, None, 0, None, None)
    ]


def test_growth_skips_empty_months_and_is_null_after_zero_revenue(spark):
    rows = [
        order(order_date="2026-01-31"),
        cancelled(order_date="2026-02-01"),
        order(order_date="2026-04-01", order_value_inr="50.00"),
    ]
    trend_df = kpi.monthly_trend(make_df(spark, rows))
    assert values(
        trend_df, "month", "revenue_change_vs_prev_month", "revenue_growth_pct"
    ) == [
        ("2026-01", None, None),
        ("2026-02", -100, -100),
        ("2026-04", 50, None),
    ]


def test_unmatched_city_is_ranked_only_with_keep_unmatched(spark):
    orders_df = make_df(
        spark,
        [
            *make_order_group(2, city="Elsewhere"),
            order(city="Pune"),
            order(city="Delhi"),
            cancelled(city="Mumbai"),
        ],
    )
    columns = ("city", "region", "revenue_inr", "revenue_rank")

    assert values(kpi.city_performance(orders_df, default_cities(spark)), *columns) == [
        ("Delhi", "North", 100, 1),
        ("Pune", "West", 100, 1),
        ("Mumbai", "West", 0, 3),
    ]
    with_unmatched_df = kpi.city_performance(
        orders_df, default_cities(spark), keep_unmatched=True
    )
    assert values(with_unmatched_df, *columns)[:2] == [
        ("Elsewhere", None, 200, 1),
        ("Delhi", "North", 100, 2),
    ]


def test_leaderboard_counts_deliveries_and_breaks_ties_by_id(spark):
    rows = make_order_group(19, 5, delivery_person_id="A") + [
        row
        for partner_id in "LKJIHGFEDCB"
        for row in make_order_group(15, delivery_person_id=partner_id)
    ]
    assert values(
        kpi.partner_leaderboard(make_df(spark, rows)), "delivery_person_id"
    ) == list("BCDEFGHIJK")


def test_hotspots_require_at_least_twenty_orders(spark):
    orders_df = make_df(
        spark,
        make_order_group(19, 19, weather_conditions="Fog")
        + make_order_group(20, 1, weather_conditions=None),
    )
    assert values(root_cause.traffic_weather_hotspots(orders_df)) == [
        ("Low", None, 20, 5)
    ]


def test_cumulative_percentage_variants_differ_on_tied_reasons(spark):
    orders_df = make_df(
        spark, [cancelled(cancellation_reason=reason) for reason in "abc"]
    )
    assert values(root_cause.cancellation_pareto(orders_df), "cumulative_pct") == [
        100,
        100,
        100,
    ]
    assert values(
        root_cause.cancellation_reasons(orders_df),
        "cumulative_pct",
        "cumulative_exact_pct",
    ) == [
        (33.3, 33.3),
        (66.6, 66.7),
        (99.9, 100),
    ]


def test_delay_ranks_differ_when_rounding_creates_a_tie(spark):
    times_by_load = {
        0: ["38.9", "38.9", "39.0"],
        1: ["38.9", "38.9", "38.8"],
        2: ["30.0"],
        3: [None],
        4: [None],
    }
    rows = [
        order(multiple_deliveries=load, delivery_time_min=time)
        for load, times in times_by_load.items()
        for time in times
    ]
    ranks = values(
        root_cause.delay_drivers(make_df(spark, rows)),
        "delay_rank",
        "delay_rank_rounded",
    )
    assert ranks == [(1, 1), (2, 1), (3, 3), (4, 4), (4, 4)]


def test_avg_orders_per_day_is_null_for_null_festival_flag(spark):
    rows = [
        order(festival=None),
        *make_order_group(2, festival="Yes"),
        order(festival="Yes", order_date="2026-03-03"),
        order(),
    ]
    assert values(
        root_cause.festival_effect(make_df(spark, rows)),
        "festival",
        "avg_orders_per_day",
    ) == [
        (None, None),
        ("No", 1),
        ("Yes", 1.5),
    ]


def test_driver_blocks_include_predefined_segments_with_no_orders(spark):
    blocks_df = dashboard.cancellation_driver_blocks(
        make_df(spark, [cancelled(), order(road_traffic_density="jam")])
    )
    assert values(
        blocks_df, "segment_value", "total_orders", "cancellation_rate_pct"
    ) == [
        ("Low", 1, 100),
        ("Medium", 0, None),
        ("High", 0, None),
        ("Jam", 0, None),
        ("Sunny", 2, 50),
        ("Yes", 0, None),
        ("No", 2, 50),
    ]


def test_sales_mix_accepts_custom_grouping_keys_and_measures(spark):
    orders_df = make_df(
        spark,
        [order(distance_km="2.00"), *make_order_group(3, order_date="2026-04-01")],
    )
    mix_df = sales.sales_mix(orders_df, ["month"], {"longest_km": F.max("distance_km")})
    assert_same_rows(
        values(mix_df, "level", "month", "revenue_share_pct", "longest_km"),
        [
            ("all", None, 100, 5),
            ("month", "2026-03", 25, 2),
            ("month", "2026-04", 75, 5),
        ],
    )


def test_drill_through_applies_all_filters(spark):
    rows = [
        order(order_id="match", weather_conditions="Fog"),
        order(order_id="last day", order_date="2026-03-31"),
        order(order_date="2026-04-01"),
        order(weather_conditions=None),
        order(city="pune"),
    ]
    filtered_df = detail.drill_through(
        make_df(spark, rows),
        last=date(2026, 3, 31),
        city="Pune",
        weather_conditions=["Fog", "Sunny"],
    )
    assert values(filtered_df, "order_id") == ["match", "last day"]


def test_in_flight_count_includes_trips_spanning_midnight(spark):
    rows = [
        order(
            order_date="2026-03-01", order_time="23:50:00", delivery_time_min="2000.0"
        ),
        order(order_date="2026-03-02", order_time="23:30:00", delivery_time_min="30.0"),
        order(order_date="2026-03-03", order_time="0:00:00"),
        order(order_date="2026-03-03", order_time="0:30:00"),
    ]
    peaks_df = capacity.peak_deliveries_in_flight(make_df(spark, rows)).orderBy(
        "order_date"
    )
    assert values(
        peaks_df.selectExpr("trips", "peak_in_flight", "string(peak_at)")
    ) == [
        (1, 1, "2026-03-01 23:50:00"),
        (1, 2, "2026-03-02 23:30:00"),
        (2, 2, "2026-03-03 00:00:00"),
    ]
