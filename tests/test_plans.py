"""Tests for the physical plan properties that determine whether a report scales to large tables."""

import re
from datetime import date

import pytest

from lastleg.operators.staging import broadcast_if_small
from lastleg.reports import detail, queries
from lastleg.sources.warehouse import OrdersTable
from tests.builders import make_df, order


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def find_order_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "delivery_orders" in line
    ]


@pytest.mark.parametrize(
    "query, columns",
    [
        (
            queries.headline_kpis,
            {"order_status", "order_value_inr", "delivery_time_min"},
        ),
        (queries.monthly_trend, {"order_status", "order_value_inr", "order_date"}),
        (queries.city_performance, {"order_status", "order_value_inr", "city"}),
        (queries.peak_hour_volume, {"order_status", "order_time"}),
        (queries.festival_effect, {"order_status", "festival", "order_date"}),
        (
            queries.cancellations_by_segment,
            {
                "order_status",
                "city",
                "festival",
                "weather_conditions",
                "road_traffic_density",
            },
        ),
        (
            queries.city_daily_rolling_kpis,
            {
                "order_status",
                "order_value_inr",
                "city",
                "order_date",
                "delivery_person_id",
            },
        ),
        (
            queries.peak_deliveries_in_flight,
            {"order_status", "city", "order_date", "order_time", "delivery_time_min"},
        ),
        (
            queries.delivery_time_percentiles,
            {"order_status", "city", "road_traffic_density", "delivery_time_min"},
        ),
    ],
)
def test_report_scans_required_columns_once_and_aggregates_before_shuffle(
    spark, sample_dir, plan_of, query, columns
):
    plan = plan_of(query(spark, sample_dir))

    (scan,) = find_order_scans(plan)
    assert (
        set(re.findall(r"(\w+):", scan.partition("ReadSchema: struct")[2])) == columns
    )
    pre_shuffle_plan = plan.partition(scan)[0].rpartition("Exchange")[2]
    assert "HashAggregate" in pre_shuffle_plan
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_filters_are_pushed_down_to_scan(spark, sample_dir, plan_of):
    assert "EqualTo(order_status,Delivered)" in plan_of(
        queries.partner_leaderboard(spark, sample_dir)
    )
    drill_through_plan = plan_of(queries.order_drill_through(spark, sample_dir))
    for predicate in (
        "GreaterThanOrEqual(order_date",
        "EqualTo(road_traffic_density,Jam)",
        "In(weather_conditions",
    ):
        assert predicate in drill_through_plan


def test_date_range_prunes_month_partitions(spark, tmp_path, plan_of):
    table = OrdersTable(spark, str(tmp_path))
    table.replace(make_df(spark, [order()]))
    plan = plan_of(detail.drill_through(table.read(), first=date(2026, 3, 15)))
    assert re.search(r"PartitionFilters: \[[^\]]*month#\d+ >= 2026-03", plan)


def test_leaderboards_apply_top_n_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        queries.partner_leaderboard(spark, sample_dir)
    )
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan_of(queries.top_partners_per_city(spark, sample_dir)),
    )


def test_enrich_orders_does_not_shuffle(spark, sample_dir, plan_of):
    assert "Exchange hashpartitioning" not in plan_of(
        queries.enrich_orders(spark, sample_dir)
    )


def test_join_side_is_broadcast_only_within_size_limit(
    spark, set_conf, monkeypatch, plan_of
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("lastleg.operators.staging.BROADCAST_LIMIT_BYTES", 1000)

    def is_broadcast(width):
        lookup_df = broadcast_if_small(
            spark.range(5).selectExpr("id", f"repeat('x', {width}) as note")
        )
        return "BroadcastHashJoin" in plan_of(spark.range(100).join(lookup_df, "id"))

    assert is_broadcast(10) and not is_broadcast(1000)
