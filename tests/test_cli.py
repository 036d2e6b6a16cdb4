"""End-to-end CLI tests, from loading CSV exports to printing reports."""

import pytest

from lastleg.catalog import get_all_queries
from lastleg.cli import main
from lastleg.streaming.sinks import result_table
from tests.builders import (
    CSV_HEADER,
    cancelled,
    change,
    csv_line,
    order,
    values,
    write_csv,
    write_parquet,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_lists_all_queries_and_rejects_unknown_query(run):
    assert set(run("list").split()) >= get_all_queries().keys()
    with pytest.raises(SystemExit):
        run("query", "no_such_report", ".")


def test_query_prints_or_saves_result(run, spark, sample_dir, tmp_path):
    assert "Delivered" in run("query", "status_profile", sample_dir)
    run("query", "status_profile", sample_dir, "--save", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_warehouse_load_maintenance_and_report_commands(run, tmp_path):
    first_order = order()
    warehouse = tmp_path / "warehouse"
    # The last line is deliberately truncated.
    write_csv(tmp_path / "orders.csv", CSV_HEADER, csv_line(first_order), "T0,PUN")
    write_parquet(tmp_path / "feed/1.parquet", [first_order, cancelled()], "order_feed")
    write_parquet(
        tmp_path / "log/1.parquet",
        [change(1, first_order, order_value_inr="250.50")],
        "order_changes",
    )

    assert (
        run("load", tmp_path / "orders.csv", warehouse)
        == "1 orders loaded, 1 lines rejected\n"
    )
    assert (
        run("append", tmp_path / "feed", warehouse)
        == "1 orders added, 1 rows skipped\n"
    )
    assert run("merge", tmp_path / "log", warehouse) == "months changed: 2026-03\n"
    assert len(run("superseded", warehouse / "orders").splitlines()) == 2
    assert run("periods", warehouse, "month") == "periods published: 2026-03-01\n"
    assert "|West|Pune|2|2|250.50|50.00|1|" in run("kpis", warehouse).replace(" ", "")
    assert (
        run("refresh", tmp_path / "feed", tmp_path / "log", warehouse)
        == "1 slices refreshed\n"
    )


def test_fails_on_empty_input_directory_or_missing_warehouse(run, capsys, tmp_path):
    for args, message in (
        (["load", tmp_path, tmp_path / "out"], "no files"),
        (["kpis", tmp_path], "no table"),
    ):
        with pytest.raises(SystemExit, match="1"):
            run(*args)
        assert message in capsys.readouterr().err


def test_stream_processes_available_files_and_stops(run, spark, tmp_path):
    for file_index in range(2):
        write_parquet(
            tmp_path / f"in/{file_index}.parquet", [order()], "delivery_orders"
        )
    run("stream", "kpis", tmp_path / "in", tmp_path / "out", "--files-per-batch", 1)
    assert values(
        result_table(spark, str(tmp_path / "out")).read(), "city", "total_orders"
    ) == [("Pune", 2)]
