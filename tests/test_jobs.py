"""Tests for batch job outputs, failure recovery and idempotency."""

import csv
import gzip
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import expr

from lastleg.plans import rebuild
from lastleg.plans.bundle import run_report_bundle, write_report_bundle
from lastleg.plans.dashboard import build_dashboard
from lastleg.plans.load import load_orders
from lastleg.plans.maintenance import append_new_orders, merge_order_changes
from lastleg.plans.periods import PeriodReports
from lastleg.plans.publish import read_published
from lastleg.plans.restatement import MonthlyMetrics
from lastleg.plans.suites import run_kpi_suite, run_rca_suite
from lastleg.quality.queries import load_audit_by_file
from lastleg.quality.validation import with_load_outcome
from lastleg.schema import ORDER_COLUMNS
from lastleg.sources import csv_files, landing
from lastleg.sources.csv_files import (
    export_orders,
    read_published_export,
    write_csv_file,
)
from lastleg.sources.inputs import default_cities, read_orders
from lastleg.sources.versions import CommitLog
from lastleg.sources.warehouse import OrdersTable, Warehouse
from lastleg.specs import load_sql_spec
from tests.builders import (
    CSV_HEADER,
    to_raw_record,
    cancelled,
    change,
    csv_line,
    make_df,
    make_order_group,
    order,
    read_rows,
    values,
    write_csv,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql


def stored(spark, location, rows):
    table = OrdersTable(spark, str(location))
    table.replace(make_df(spark, rows))
    return table


def test_load_routes_every_line_to_orders_table_or_quarantine(spark, tmp_path):
    columns_no_festival = sorted(set(ORDER_COLUMNS) - {"festival"})
    # Synthetic bad records.
    invalid_line = csv_line(order(order_id="B", order_date="2026-02-30", city=""))
    truncated_line = "C,PUNRES01"
    duplicate_line = csv_line(order(order_id=" A", city="Delhi"), columns_no_festival)
    write_csv(
        tmp_path / "in/1.csv",
        CSV_HEADER,
        csv_line(order(order_id="A", festival="yes")),
        invalid_line,
        truncated_line,
    )
    write_csv(
        tmp_path / "in/2.csv",
        ",".join(columns_no_festival),
        duplicate_line,
        csv_line(order(order_id="B"), columns_no_festival),
    )
    stored(spark, tmp_path / "out/orders", [order(order_id="OLD")])

    warehouse = load_orders(
        spark, str(tmp_path / "in"), default_cities(spark), str(tmp_path / "out")
    )

    assert sorted(values(warehouse.orders.read(), "order_id", "city", "festival")) == [
        ("A", "Pune", "Yes"),
        ("B", "Pune", "No"),
    ]
    assert sorted(
        (Path(file).name, *rest)
        for file, *rest in values(warehouse.rejected_lines.read())
    ) == [
        ("1.csv", 3, invalid_line, "invalid", "city: not_null, order_date: type"),
        ("1.csv", 4, truncated_line, "malformed", None),
        ("2.csv", 2, duplicate_line, "duplicate", None),
    ]
    assert_same_rows(warehouse.cities.read().collect(), default_cities(spark).collect())


def test_load_and_audit_handle_byte_order_mark_consistently(spark, tmp_path):
    files = {
        1: [f"\ufeff{CSV_HEADER}", *map(csv_line, make_order_group(20))],
        2: [CSV_HEADER, csv_line(order())],
    }
    for file_id, file_lines in files.items():
        write_csv(tmp_path / f"in/{file_id}.csv", *file_lines)
    line_rows = [
        {"file_id": f, "line_no": n, "line_text": text}
        for f, file_lines in files.items()
        for n, text in enumerate(file_lines)
    ]

    warehouse = load_orders(
        spark, str(tmp_path / "in"), default_cities(spark), str(tmp_path / "out")
    )
    audit_df = load_audit_by_file(
        spark, write_tables(tmp_path, {"order_csv_lines": line_rows})
    )

    assert (
        warehouse.orders.read().count() == sum(values(audit_df, "loaded_records")) == 21
    )


def test_header_detection_does_not_scan_entire_file(spark, tmp_path):
    # The file is deliberately truncated, so a full scan would fail.
    content = "".join(f"{i}\n" for i in range(400_000)).encode()
    (tmp_path / "large.csv.gz").write_bytes(gzip.compress(content, 1)[:-1000])
    assert landing.read_exports(spark, str(tmp_path)).columns


def test_skewed_order_id_is_split_across_tasks_when_duplicates_exceed_broadcast_limit(
    spark, as_if_large, set_conf
):
    size_settings = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    set_conf({f"spark.sql.adaptive.{name}": "1k" for name in size_settings})
    records_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id as row_id",
        "if(id % 3 > 0, 'ORD0', string(id)) as order_id",
        "true as is_valid",
    )
    outcomes = (
        with_load_outcome(records_df, ["row_id"])
        .selectExpr("outcome", "spark_partition_id() as task")
        .collect()
    )
    assert Counter(row.outcome for row in outcomes) == {
        "loaded": 10_001,
        "duplicate": 19_999,
    }
    assert max(Counter(row.task for row in outcomes).values()) < 6000


def test_load_rejects_lookup_with_duplicate_city(spark, tmp_path):
    cities_df = default_cities(spark)
    with pytest.raises(ValueError, match="Pune"):
        load_orders(
            spark,
            str(tmp_path),
            cities_df.union(cities_df.filter("city = 'Pune'")),
            str(tmp_path / "out"),
        )


def test_export_replaces_previous_version_and_writes_standard_csv(
    spark, tmp_path, awkward_dir
):
    export_orders(make_df(spark, [order(order_id="OLD")]), str(tmp_path))
    special_strings = ["#hash", "cr\rlf\r\n", '"', '\\"', "\t"]
    rows = read_rows(awkward_dir, "delivery_orders") + [
        order(order_id=text, cancellation_reason=text) for text in special_strings
    ]

    files = sorted(
        Path(
            export_orders(make_df(spark, rows), str(tmp_path), records_per_file=400)
        ).glob("*.csv")
    )

    records = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as stream:
            header, *file_records = csv.reader(stream, strict=True)
        assert header == list(ORDER_COLUMNS)
        records += file_records
    rows.sort(
        key=lambda row: (str(row["order_date"]), row["order_time"], row["order_id"])
    )
    assert len(files) > 3
    assert records == [
        [text or "" for text in to_raw_record(row).values()] for row in rows
    ]
    exported_rows = (
        read_published_export(spark, str(tmp_path)).orderBy("position").collect()
    )
    assert [
        [text or "" for text in to_raw_record(row).values()] for row in exported_rows
    ] == records


def test_export_stays_sorted_when_task_count_is_capped(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lastleg.sources.csv_files._MAX_EXPORT_TASKS", 3)
    rows = [order(order_id=str(i)) for i in range(60)]

    export_dir = export_orders(make_df(spark, rows), str(tmp_path), records_per_file=1)

    assert len(list(Path(export_dir).glob("*.csv"))) == 3
    order_ids = values(
        read_published_export(spark, str(tmp_path)).orderBy("position"), "order_id"
    )
    assert order_ids == sorted(row["order_id"] for row in rows)


def test_export_splits_files_by_size_for_large_records(spark, tmp_path):
    large_records_df = make_df(
        spark, [order(order_id=f"{i:04}") for i in range(1500)]
    ).withColumn("cancellation_reason", expr("repeat(order_id, 25000)"))

    files = list(Path(export_orders(large_records_df, str(tmp_path))).glob("*.csv"))

    assert max(file.stat().st_size for file in files) < 64 * 1024 * 1024
    exported_rows = values(
        read_published_export(spark, str(tmp_path)), "position", "order_id"
    )
    assert sorted(exported_rows) == [(i + 1, f"{i:04}") for i in range(1500)]


def test_export_preserves_row_order_across_more_than_1000_files(spark, tmp_path):
    rows = [order(order_id=str(i)) for i in range(1010)]

    export_dir = export_orders(make_df(spark, rows), str(tmp_path), records_per_file=1)

    exported_df = read_published_export(spark, str(tmp_path))
    assert (
        len(list(Path(export_dir).glob("*.csv")))
        == len(exported_df.inputFiles())
        > 1000
    )
    assert sorted(values(exported_df, "position", "order_id")) == list(
        enumerate(sorted(map(str, range(1010))), 1)
    )


def test_export_is_read_in_single_scan_and_matches_direct_directory_read(
    spark, tmp_path, monkeypatch, counted
):
    rows = [order(order_id=f"{i:03}") for i in range(200)]
    export_dir = export_orders(make_df(spark, rows), str(tmp_path), records_per_file=17)
    records_read = spark.sparkContext.accumulator(0)
    original_scan = csv_files.scan_by_file
    monkeypatch.setattr(
        csv_files,
        "scan_by_file",
        lambda *args: counted(records_read, original_scan(*args)),
    )

    exported_rows = sorted(
        values(read_published_export(spark, str(tmp_path)), "position", "order_id")
    )

    assert records_read.value == len(rows)
    assert exported_rows == [
        (position, row["order_id"]) for position, row in enumerate(rows, 1)
    ]
    assert (
        sorted(values(read_published_export(spark, export_dir), "position", "order_id"))
        == exported_rows
    )


@pytest.mark.parametrize("tasks", [1, 2, 12])
def test_export_handles_null_keys_duplicates_and_empty_input(
    spark, tmp_path, empty_dir, monkeypatch, tasks
):
    monkeypatch.setattr(csv_files, "_MAX_EXPORT_TASKS", tasks)
    rows = [
        dict.fromkeys(ORDER_COLUMNS),
        order(order_id="Z", order_date=None),
        order(order_id=None),
    ]
    rows += [order(order_id="A")] * 9 + [
        order(order_id="B", cancellation_reason="two\n\nlines")
    ]

    export_orders(make_df(spark, rows[::-1]), str(tmp_path), records_per_file=1)
    exported_rows = values(
        read_published_export(spark, str(tmp_path)), "position", "order_id"
    )
    assert sorted(exported_rows) == [
        (position, row["order_id"]) for position, row in enumerate(rows, 1)
    ]

    for empty_df in (make_df(spark, []), read_orders(spark, empty_dir)):
        export_orders(empty_df, str(tmp_path))
        assert read_published_export(spark, str(tmp_path)).collect() == []


def test_failed_report_write_preserves_existing_file(spark, tmp_path):
    path = tmp_path / "report.csv"
    write_csv_file(spark.range(2), str(path))

    with pytest.raises(Exception, match="stopped"):
        write_csv_file(
            spark.range(50_000).filter("id < 40000 or raise_error('stopped') is null"),
            str(path),
        )

    assert path.read_text() == "id\n0\n1\n" and not list(tmp_path.glob(".draft*"))


def test_report_bundle_reads_export_and_overwrites_existing_files(spark, tmp_path):
    out_dir = tmp_path / "new/reports"
    cities_df = default_cities(spark)
    assert (
        write_report_bundle(make_df(spark, []), cities_df, str(out_dir)).row_counts[
            "monthly_trend"
        ]
        == 0
    )
    rows = [
        order(order_value_inr="999999.99", weather_conditions=None),
        order(
            city="Elsewhere",
            order_date="2026-04-01",
            order_time="09:00:00",
            multiple_deliveries=None,
        ),
        cancelled(cancellation_reason='Gate "B", locked'),
    ]
    export_orders(make_df(spark, rows), str(tmp_path / "export"))

    summary = run_report_bundle(
        spark, str(tmp_path / "export"), cities_df, str(out_dir)
    )

    lines_by_report = {
        file.stem: file.read_text().splitlines() for file in out_dir.glob("[!.]*")
    }
    assert lines_by_report == {
        "headline_kpis": [
            "total_orders,delivered_orders,cancelled_orders,cancellation_rate_pct,revenue_inr,"
            "avg_order_value_inr,avg_delivery_time_min",
            "3,2,1,33.33,1000099.99,500050.00,30.0",
        ],
        "monthly_trend": [
            "month,total_orders,cancelled_orders,revenue_inr,cancellation_rate_pct,revenue_growth_pct",
            "2026-03,2,1,999999.99,50.00,",
            "2026-04,1,0,100.00,0.00,-100.0",
        ],
        "city_performance": [
            "region,city,total_orders,cancellation_rate_pct,revenue_inr,revenue_rank",
            "West,Pune,2,50.00,999999.99,1",
        ],
        "rca_cancellations_by_segment": [
            "dimension,segment_value,total_orders,cancellation_rate_pct",
            "city,Pune,2,50.00",
            "city,Elsewhere,1,0.00",
            "festival,No,3,33.33",
            "road_traffic_density,Low,3,33.33",
            "weather_conditions,Sunny,2,50.00",
        ],
        "cancellation_reasons": [
            "cancellation_reason,occurrences,pct_of_cancellations,cumulative_pct",
            '"Gate ""B"", locked",1,100.0,100.0',
        ],
        "delay_drivers": [
            "road_traffic_density,multiple_deliveries,delivered_orders,avg_delivery_time_min,delay_rank",
            "Low,0,1,30.0,1",
        ],
        "peak_hour_volume": [
            "order_hour,total_orders,cancellation_rate_pct",
            "9,1,0.00",
            "12,2,50.00",
        ],
    }
    assert summary.row_counts == {
        name: len(lines) - 1 for name, lines in lines_by_report.items()
    }
    assert summary.headline["revenue_inr"] == Decimal("1000099.99")


def test_dashboard_publishes_order_detail_kpi_cards_and_charts(spark, tmp_path):
    extract_rows = [
        {"row_id": i, **to_raw_record(row)}
        for i, row in enumerate(make_order_group(3, 1, order_value_inr="1000.25"))
    ]

    build_dashboard(
        make_df(spark, extract_rows, "order_extract"),
        default_cities(spark),
        str(tmp_path),
    )

    def collect_table(name, *columns):
        return values(read_published(spark, str(tmp_path), name), *columns)

    assert (
        collect_table("order_detail", "month", "order_hour", "region")
        == [("2026-03", 12, "West")] * 3
    )
    assert collect_table("kpi_cards", "display") == ["3", "2,001", "33.33%", "30.0"]
    assert collect_table("chart_series", "value") == [
        3,
        2000.5,
        33.33,
        None,
        None,
        None,
        1,
    ]
    assert collect_table("kpi_summary", "cancellation_rate_pct") == [100 / 3]
    assert len(collect_table("city_lookup")) == 7


def test_interrupted_rebuild_resumes_from_checkpoint_and_reconciles_outputs(
    spark, tmp_path, monkeypatch
):
    write_csv(tmp_path / "in/1.csv", CSV_HEADER, csv_line(order()))
    rebuild_args = (
        spark,
        str(tmp_path / "in"),
        default_cities(spark),
        str(tmp_path / "out"),
    )
    load_spy = Mock(wraps=load_orders)
    monkeypatch.setattr(rebuild, "load_orders", load_spy)

    def interrupt_rebuild_at(stage):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(rebuild, stage, Mock(side_effect=InterruptedError))
            rebuild.rebuild(*rebuild_args)

    interrupt_rebuild_at("run_kpi_suite")
    write_csv(tmp_path / "in/2.csv", CSV_HEADER, csv_line(cancelled()))
    interrupt_rebuild_at("write_report_bundle")
    assert load_spy.call_count == 2, "new input must be loaded"

    reconciliation_df = rebuild.rebuild(*rebuild_args)
    assert load_spy.call_count == 2, "a finished stage must not run again"
    outputs = ("orders_table", "kpi_results", "report_files", "dashboard")
    assert_same_rows(
        values(reconciliation_df),
        [(output, "2026-03", 2, 50, 100) for output in outputs],
    )

    Warehouse(spark, str(tmp_path / "out")).orders.append(make_df(spark, [order()]))
    with pytest.raises(rebuild.OutputMismatchError):
        rebuild.cross_check(spark, str(tmp_path / "out"))


def test_append_deduplicates_new_orders_and_preserves_existing_ones(spark, tmp_path):
    table = stored(spark, tmp_path, [order(order_id="A")])
    feed_df = make_df(
        spark,
        [
            order(order_id="A", city="Delhi"),
            *[order(order_id="a")] * 3,
            order(order_id="B"),
        ],
        "order_feed",
    )

    assert append_new_orders(table, feed_df) == (2, 3)
    assert append_new_orders(table, feed_df) == (0, 5)
    table.compact()

    assert sorted(values(table.read(), "order_id", "city")) == [
        ("A", "Pune"),
        ("B", "Pune"),
        ("a", "Pune"),
    ]
    assert len(table.read().inputFiles()) == 1


def test_merge_is_atomic_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    unchanged_order, updated_order, deleted_order = (
        order(order_id=order_id, order_date=f"2026-0{month}-01")
        for month, order_id in enumerate(("kept", "moved", "gone"), 1)
    )
    table = stored(spark, tmp_path, [unchanged_order, updated_order, deleted_order])
    january_files = table.stored.read(["2026-01"]).inputFiles()
    changes_df = make_df(
        spark,
        [
            change(7, updated_order, order_date="2026-04-01"),
            change(8, deleted_order, is_deleted=True),
        ],
        "order_changes",
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "commit", Mock(side_effect=InterruptedError))
        merge_order_changes(table, changes_df)
    assert sorted(values(table.read(), "month")) == ["2026-01", "2026-02", "2026-03"]

    assert merge_order_changes(table, changes_df) == ["2026-02", "2026-03", "2026-04"]
    assert merge_order_changes(table, changes_df) == []
    assert append_new_orders(table, make_df(spark, [deleted_order])) == (0, 1)
    assert sorted(values(table.read(), "order_id", "month", "last_change_id")) == [
        ("kept", "2026-01", None),
        ("moved", "2026-04", 7),
    ]
    assert table.stored.read(["2026-01"]).inputFiles() == january_files


@pytest.mark.parametrize("slices, days", [(None, [1, 30]), (124, [5])])
def test_single_order_update_rewrites_only_one_file_in_its_month(
    spark, tmp_path, slices, days
):
    rows = [order(order_date=f"2026-03-{day:02}") for day in days for _ in range(40)]
    table = OrdersTable(spark, str(tmp_path), slices)
    table.replace(make_df(spark, rows))
    files_before = set(table.read().inputFiles())

    merge_order_changes(
        table, make_df(spark, [change(1, rows[0], city="Delhi")], "order_changes")
    )

    assert len(files_before - set(table.read().inputFiles())) == 1 < len(files_before)
    assert sorted(values(table.read(), "city")) == ["Delhi"] + ["Pune"] * (
        len(rows) - 1
    )


def test_merge_above_broadcast_limit_does_not_shuffle_unchanged_orders(
    spark, tmp_path, monkeypatch, set_conf, stored_writes, shuffles_above
):
    monkeypatch.setattr("lastleg.operators.staging.BROADCAST_LIMIT_BYTES", 10_000)
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        order(order_date=f"2026-03-{day:02}") for day in (1, 30) for _ in range(1001)
    ]
    table = stored(spark, tmp_path, rows)
    changes = [
        change(change_id, row, city="Delhi") for change_id, row in enumerate(rows[::2])
    ]

    merge_order_changes(table, make_df(spark, changes, "order_changes"))

    assert shuffles_above(stored_writes[-1], "payment_type") == 0
    expected = [
        (row["order_id"], "Pune" if i % 2 else "Delhi") for i, row in enumerate(rows)
    ]
    assert sorted(values(table.read(), "order_id", "city")) == sorted(expected)


def test_merge_handles_overlapping_out_of_order_batches(spark, tmp_path, awkward_dir):
    table = stored(spark, tmp_path, read_rows(awkward_dir, "delivery_orders"))
    changes = read_rows(awkward_dir, "order_changes")
    for batch in (changes[150:], changes[:200]):
        merge_order_changes(table, make_df(spark, batch, "order_changes"))

    _, expected = run_sql(load_sql_spec("plans", "merge_order_changes"), awkward_dir)
    assert_same_rows(
        table.read().select(*ORDER_COLUMNS, "last_change_id").collect(), expected
    )


def test_restatement_upserts_changed_groups_and_deletes_empty_groups(spark, tmp_path):
    rows = [order(), order(city="Delhi")]
    orders_df = make_df(spark, rows)
    changes_df = make_df(spark, [change(1, rows[1], city="Mumbai")], "order_changes")
    metrics = MonthlyMetrics(spark, str(tmp_path))
    metrics.publish(orders_df)

    assert sorted(
        values(
            metrics.restate(orders_df, changes_df),
            "city",
            "orders_before",
            "orders_after",
        )
    ) == [
        ("Delhi", 1, 0),
        ("Mumbai", 0, 1),
    ]
    files_before = metrics.read().inputFiles()
    assert values(metrics.restate(orders_df, changes_df)) == []
    assert metrics.read().inputFiles() == files_before
    assert sorted(values(metrics.read())) == [
        ("2026-03", "Mumbai", 1, 0, 100),
        ("2026-03", "Pune", 1, 0, 100),
    ]


def test_period_reports_backfill_and_include_late_arriving_orders_on_rerun(
    spark, tmp_path
):
    rows = [
        order(order_date=day)
        for day in (
            "2026-02-09",
            "2026-02-22",
            "2026-03-02",
            "2026-03-08",
            "2026-03-09",
        )
    ]
    weekly_reports = PeriodReports(spark, str(tmp_path), "week")
    midweek = date(2026, 3, 4)

    assert weekly_reports.publish(make_df(spark, rows), midweek, midweek) == [
        "2026-02-16",
        "2026-03-02",
    ]
    with_late_orders_df = make_df(
        spark,
        rows
        + make_order_group(2, order_date="2026-03-03")
        + [order(order_date="2026-02-17")],
    )
    assert weekly_reports.publish(with_late_orders_df) == ["2026-02-09", "2026-03-09"]
    assert weekly_reports.publish(with_late_orders_df) == []
    assert values(weekly_reports.read().orderBy("period_start"), "total_orders") == [
        1,
        1,
        2,
        1,
    ]

    assert weekly_reports.publish(
        with_late_orders_df, midweek, midweek, rerun=True
    ) == ["2026-03-02"]
    assert values(
        weekly_reports.read().orderBy("period_start"),
        "total_orders",
        "revenue_growth_pct",
    ) == [
        (1, None),
        (1, 0),
        (4, 300),
        (1, -75),
    ]
