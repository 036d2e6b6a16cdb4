"""Tests for incremental refresh between full rebuilds: batched input, failure recovery and minimal rewrites."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from lastleg.plans import refresh
from lastleg.plans.bundle import write_report_bundle
from lastleg.plans.dashboard import publish_dashboard
from lastleg.plans.maintenance import append_new_orders
from lastleg.plans.publish import read_published
from lastleg.plans.rebuild import OutputMismatchError
from lastleg.plans.suites import run_kpi_suite, run_rca_suite
from lastleg.schema import ORDER_COLUMNS
from lastleg.sources.inputs import default_cities, read_cities, read_orders, read_table
from lastleg.sources.stored import StoredTable
from lastleg.sources.warehouse import Warehouse
from tests.builders import cancelled, change, make_df, order, values, write_parquet
from tests.comparison import assert_same_rows


def test_refresh_is_incremental_and_recomputes_only_changed_partitions(
    spark, tmp_path, monkeypatch
):
    location = str(tmp_path)
    warehouse = Warehouse(spark, location)
    unchanged = order(order_date="2026-01-05")
    moved = order(order_date="2026-02-05")
    deleted = order()
    added = cancelled(city="Goa", road_traffic_density=None)
    warehouse.cities.replace(default_cities(spark))
    warehouse.orders.replace(make_df(spark, [unchanged, moved]))
    publish_dashboard(
        warehouse.orders.read(), warehouse.cities.read(), warehouse.dashboard
    )

    def run_refresh(feed, changes):
        return refresh.refresh(
            make_df(spark, feed, "order_feed"),
            make_df(spark, changes, "order_changes"),
            location,
        )

    def read_detail():
        return read_published(spark, warehouse.dashboard, "order_detail")

    run_refresh([], [change(5, deleted, is_deleted=True)])
    january_files = {
        file for file in read_detail().inputFiles() if "month=2026-01" in file
    }

    correction = change(7, moved, order_date="2026-03-02", order_value_inr="250.50")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            refresh, "publish_with_detail", Mock(side_effect=InterruptedError)
        )
        run_refresh([deleted, added, added], [correction])
    assert sorted(values(read_detail(), "month")) == [
        "2026-01",
        "2026-02",
    ], "readers keep the last whole dashboard"

    assert run_refresh([moved], [change(4, deleted), change(6, moved)]) == [
        "2026-02/0",
        "2026-03/0",
    ]
    assert run_refresh([deleted, added], [correction]) == []
    assert january_files and january_files < set(read_detail().inputFiles())
    assert sorted(values(read_detail(), "month")) == ["2026-01", "2026-03", "2026-03"]
    assert_same_rows(
        refresh.outputs_overview(spark, location).collect(),
        [
            ("orders_table", "2026-01-05", 1, 0, 100),
            ("orders_table", "2026-03-02", 2, 50, 250.5),
            ("kpi_results", "Pune", 2, 0, 350.5),
            ("rca_results", "Low", 2, 0, None),
            ("rca_results", None, 1, 100, None),
            ("report_files", "2026-01", 1, 0, 100),
            ("report_files", "2026-03", 2, 50, 250.5),
            ("dashboard", "Pune", 2, 0, 350.5),
            ("dashboard", "Goa", 1, 100, 0),
        ],
    )


def test_detail_is_not_shuffled_and_summary_has_far_fewer_rows_than_orders(
    spark, tmp_path, stored_writes, shuffles_above
):
    warehouse = Warehouse(spark, str(tmp_path))
    rows = [
        order(
            order_date=f"2026-03-{day:02}",
            order_time=f"{hour}:00:00",
            city=f"City {city}",
        )
        for day in range(1, 6)
        for hour in range(10, 14)
        for city in range(20)
    ]
    warehouse.cities.replace(default_cities(spark))
    warehouse.orders.replace(make_df(spark, rows))

    refresh.update_outputs(spark, str(tmp_path))

    (detail_df,) = (df for df in stored_writes if "is_cancelled" in df.columns)
    (summary_df,) = (df for df in stored_writes if "total_orders" in df.columns)
    assert shuffles_above(detail_df, "payment_type") == 0
    assert summary_df.count() == 5 * 4 + 20 + 1
    assert read_published(spark, warehouse.dashboard, "order_detail").count() == len(
        rows
    )
    assert (
        values(
            read_published(spark, warehouse.kpi_results, "peak_hour_volume"),
            "total_orders",
        )
        == [100] * 4
    )


def test_reports_share_one_summary_scan_and_reconciliation_reuses_leaderboard_scan(
    spark, tmp_path, monkeypatch, counted
):
    warehouse = Warehouse(spark, str(tmp_path))
    rows = [order() for _ in range(20)]
    warehouse.cities.replace(default_cities(spark))
    warehouse.orders.replace(make_df(spark, rows))
    orders_read = spark.sparkContext.accumulator(0)
    totals_read = spark.sparkContext.accumulator(0)
    original_read = StoredTable.read

    def read_with_row_count(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        if "is_deleted" in df.columns:
            return counted(orders_read, df)
        return counted(totals_read, df) if "level" in df.columns else df

    monkeypatch.setattr(StoredTable, "read", read_with_row_count)
    refresh.update_outputs(spark, str(tmp_path))

    assert totals_read.value == 3, "the one row of each stored level, once"
    assert orders_read.value == 3 * len(
        rows
    ), "for the detail, for the totals, and for leaderboard and check"
    assert values(
        read_published(spark, warehouse.kpi_results, "partner_leaderboard"),
        "delivered_orders",
    ) == [20]


def test_reconciliation_fails_when_summary_misses_an_order(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    original_derive = refresh._derive_slices
    warehouse.cities.replace(default_cities(spark))
    warehouse.orders.replace(make_df(spark, [order()]))

    def derive_then_append_order(*args):
        original_derive(*args)
        warehouse.orders.append(make_df(spark, [order()]))

    monkeypatch.setattr(refresh, "_derive_slices", derive_then_append_order)
    with pytest.raises(OutputMismatchError):
        refresh.update_outputs(spark, str(tmp_path))


def test_refreshed_outputs_count_null_keys_and_duplicate_orders(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    null_key_order = order(
        delivery_person_id=None,
        city=None,
        road_traffic_density=None,
        weather_conditions=None,
    )
    warehouse.cities.replace(default_cities(spark))
    warehouse.orders.replace(
        make_df(spark, [null_key_order] * 15 + [cancelled(festival=None)])
    )

    refresh.update_outputs(spark, str(tmp_path))

    partners_df = read_published(spark, warehouse.kpi_results, "partner_leaderboard")
    traffic_df = read_published(
        spark, warehouse.rca_results, "cancellations_by_traffic"
    )
    assert values(partners_df, "delivery_person_id", "delivered_orders") == [(None, 15)]
    assert values(traffic_df, "road_traffic_density", "total_orders") == [
        ("Low", 1),
        (None, 15),
    ]
    assert Path(
        warehouse.report_files, "rca_cancellations_by_segment.csv"
    ).read_text().splitlines()[1:] == [
        "city,Pune,1,100.00",
        "festival,No,15,0.00",
        "road_traffic_density,Low,1,100.00",
        "weather_conditions,Sunny,1,100.00",
    ]


def test_refreshed_outputs_match_full_recompute(spark, tmp_path, awkward_dir):
    refreshed, direct = (
        Warehouse(spark, str(tmp_path / name)) for name in ("refreshed", "direct")
    )
    orders_df = read_orders(spark, awkward_dir)
    cities_df = read_cities(spark, awkward_dir)
    refreshed.cities.replace(cities_df)
    refreshed.orders.replace(orders_df)

    refresh.update_outputs(spark, str(tmp_path / "refreshed"))

    expected = {
        refreshed.kpi_results: run_kpi_suite(
            orders_df, cities_df, direct.kpi_results
        ).reports,
        refreshed.rca_results: run_rca_suite(orders_df, direct.rca_results).reports,
        refreshed.dashboard: publish_dashboard(orders_df, cities_df, direct.dashboard),
    }
    for location, tables in expected.items():
        for name, table in tables.items():
            assert_same_rows(
                read_published(spark, location, name).select(table.columns).collect(),
                table.collect(),
            )
    for name in write_report_bundle(
        orders_df, cities_df, direct.report_files
    ).row_counts:
        actual_csv, expected_csv = (
            Path(wh.report_files, f"{name}.csv").read_bytes()
            for wh in (refreshed, direct)
        )
        assert actual_csv == expected_csv


def test_new_orders_are_shuffled_only_for_grouping_and_write_partitioning(
    spark, tmp_path, awkward_dir, as_if_large, stored_writes, shuffles_above
):
    table = Warehouse(spark, str(tmp_path)).orders
    table.replace(read_orders(spark, awkward_dir))

    append_new_orders(table, read_table(spark, awkward_dir, "order_feed"))

    assert shuffles_above(stored_writes[-1], "payment_type") == 2


def test_feed_with_too_many_ids_to_broadcast_is_shuffled_only_for_write_partitioning(
    spark, tmp_path, monkeypatch, set_conf, stored_writes, shuffles_above
):
    monkeypatch.setattr("lastleg.operators.staging.BROADCAST_LIMIT_BYTES", 10_000)
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = Warehouse(spark, str(tmp_path)).orders
    rows = [order() for _ in range(2000)]
    table.replace(make_df(spark, rows[::2]))
    write_parquet(tmp_path / "order_feed.parquet", rows + [rows[1]] * 500, "order_feed")

    assert append_new_orders(table, read_table(spark, str(tmp_path), "order_feed")) == (
        1000,
        1500,
    )

    assert shuffles_above(stored_writes[-1], "payment_type") == 1
    assert sorted(values(table.read(), "order_id")) == sorted(
        row["order_id"] for row in rows
    )


@pytest.mark.parametrize("kind", ["folder", "files named twice", "joined", "empty"])
def test_null_and_conflicting_ids_are_appended_once_for_any_feed_type(
    spark, tmp_path, kind
):
    table = Warehouse(spark, str(tmp_path)).orders
    feed_dir = tmp_path / "feed"
    existing = [order(order_id="A"), order(order_id=None)]
    table.replace(make_df(spark, existing))
    batch_1 = [
        order(order_id="A", city="Goa"),
        order(order_id="B"),
        order(order_id=None),
    ]
    batch_2 = [
        order(order_id="C"),
        order(order_id=None),
        order(order_id="B", order_date="2026-04-01", city=None),
    ]
    for batch_id, rows in enumerate((batch_1, batch_2)):
        write_parquet(
            feed_dir / f"arrival={batch_id}/orders.parquet", rows, "order_feed"
        )
    feed_df = spark.read.parquet(str(feed_dir))
    feeds = {
        "folder": feed_df,
        "files named twice": spark.read.parquet(*feed_df.inputFiles() * 2),
        "joined": feed_df.crossJoin(spark.range(2)),
        "empty": feed_df.filter("false"),
    }
    added_ids = [] if kind == "empty" else ["B", "C", None]

    assert append_new_orders(table, feeds[kind]) == (
        len(added_ids),
        feeds[kind].count() - len(added_ids),
    )

    assert sorted(values(table.read(), "order_id"), key=str) == sorted(
        ["A", None, *added_ids], key=str
    )
    assert set(values(table.read(), *ORDER_COLUMNS)) <= set(
        values(make_df(spark, existing + batch_1[1:] + batch_2))
    )
