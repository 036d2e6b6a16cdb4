"""Revenue, cancellation and delay analytics for delivery orders."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastleg.catalog import PACKAGES, get_all_queries, discover_queries
from lastleg.functions.times import GRAINS
from lastleg.plans import bundle, dashboard, load, maintenance, rebuild, refresh, suites
from lastleg.plans.periods import PeriodReports
from lastleg.session import build_session
from lastleg.sources.csv_files import export_orders
from lastleg.sources.inputs import default_cities, read_files, stream_files
from lastleg.sources.landing import list_exports
from lastleg.sources.versions import superseded_folders
from lastleg.sources.warehouse import Warehouse
from lastleg.streaming import alerts, corrections, kpis, partners
from lastleg.streaming.load import load_continuously

# Streaming jobs whose only input is a stream, as name -> (table defining the source schema, job function).
_STREAMS = {
    "load": ("order_extract", load_continuously),
    "kpis": ("delivery_orders", kpis.refresh_kpis),
    "scorecards": ("delivery_orders", partners.keep_scorecards),
    "trend": ("order_feed", kpis.refresh_monthly_trend),
    "alerts": ("order_feed", alerts.watch_cancellations),
    "shifts": ("order_feed", partners.track_shifts),
}

_ARGUMENTS = {
    "name": {"help": "a query, as shown by the list command"},
    "data_dir": {"help": "folder of input tables, each stored as <table>.parquet"},
    "exports": {"help": "CSV file, or folder of CSV files"},
    "source": {"help": "folder of Parquet files"},
    "feed": {"help": "folder of Parquet files with new orders"},
    "changes": {
        "help": "folder of Parquet files with inserts, corrections and deletions"
    },
    "orders": {"help": "Parquet snapshot of the orders"},
    "warehouse": {"help": "location of the stored tables"},
    "location": {"help": "a stored table or published result"},
    "output": {"help": "where the result goes"},
    "grain": {"choices": GRAINS},
    "job": {"choices": tuple(_STREAMS)},
    "--cities": {"help": "Parquet city lookup (default: the standard network)"},
    "--save": {
        "help": "write the whole result as Parquet to this new folder instead of printing it"
    },
    "--rows": {
        "type": int,
        "default": 40,
        "help": "rows to print per table (default: %(default)s)",
    },
    "--first": {"type": date.fromisoformat, "help": "a day in the first period"},
    "--last": {"type": date.fromisoformat, "help": "a day in the last period"},
    "--rerun": {
        "action": "store_true",
        "help": "replace periods that are published already",
    },
    "--every": {
        "help": "keep running at an interval such as '1 minute' (default: stop when caught up)"
    },
    "--files-per-batch": {"type": int, "help": "most files in one micro-batch"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_queries()
        return
    if args.command == "query" and args.name not in get_all_queries():
        parser.error(f"unknown query {args.name!r}; the list command shows them all")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except (FileNotFoundError, rebuild.OutputMismatchError) as exc:
        parser.exit(1, f"{parser.prog}: error: {exc}\n")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lastleg", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master (default: that of spark-submit, else local)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help=_list_queries.__doc__)

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *arg_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    trigger_args = ("--every", "--files-per-batch")
    add_command("query", _run_query, "name", "data_dir", "--save", "--rows")
    add_command("rebuild", _rebuild, "exports", "warehouse", "--cities", "--rows")
    add_command("refresh", _refresh, "feed", "changes", "warehouse")
    add_command("load", _load, "exports", "warehouse", "--cities")
    add_command("append", _append, "source", "warehouse")
    add_command("merge", _merge, "source", "warehouse")
    add_command("compact", _compact, "warehouse")
    add_command("superseded", _list_superseded, "location")
    add_command("kpis", _publish_kpis, "warehouse", "--rows")
    add_command("rca", _publish_rca, "warehouse", "--rows")
    add_command("dashboard", _publish_dashboard, "warehouse")
    add_command(
        "dashboard-from-extract",
        _publish_dashboard_from_extract,
        "source",
        "output",
        "--cities",
    )
    add_command(
        "periods",
        _publish_period_reports,
        "warehouse",
        "grain",
        "--first",
        "--last",
        "--rerun",
    )
    add_command("export", _export, "warehouse", "output")
    add_command("report", _write_csv_reports, "exports", "output", "--cities")
    add_command("stream", _stream, "job", "source", "output", *trigger_args)
    add_command(
        "stream-cities", _stream_cities, "source", "output", "--cities", *trigger_args
    )
    add_command(
        "stream-corrections",
        _stream_corrections,
        "orders",
        "source",
        "output",
        *trigger_args,
    )
    return parser


def _list_queries() -> None:
    """List the built-in queries."""
    for package in PACKAGES:
        print(package)
        for name, query in discover_queries(package).items():
            print(f"  {name:32} {query.__doc__.splitlines()[0]}")


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a data directory."""
    result = get_all_queries()[args.name](spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        _show_tables({args.name: result}, args.rows)


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Load CSV exports and rebuild all results, report files and dashboard tables."""
    reconciliation = rebuild.rebuild(
        spark,
        _resolve_export_path(spark, args),
        _load_cities(spark, args),
        args.warehouse,
    )
    _show_tables({"cross-check": reconciliation.orderBy("month", "output")}, args.rows)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Ingest new orders and corrections, and update all results, report files and dashboard tables."""
    feed = read_files(spark, args.feed, "order_feed")
    changes = read_files(spark, args.changes, "order_changes")
    print(f"{len(refresh.refresh(feed, changes, args.warehouse))} slices refreshed")


def _load(spark: SparkSession, args: Namespace) -> None:
    """Validate CSV exports and overwrite the orders table with them."""
    warehouse = load.load_orders(
        spark,
        _resolve_export_path(spark, args),
        _load_cities(spark, args),
        args.warehouse,
    )
    print(
        f"{warehouse.orders.read().count()} orders loaded, {warehouse.rejected_lines.read().count()} lines rejected"
    )


def _append(spark: SparkSession, args: Namespace) -> None:
    """Append new orders from a feed to the orders table."""
    feed = read_files(spark, args.source, "order_feed")
    summary = maintenance.append_new_orders(
        Warehouse(spark, args.warehouse).orders, feed
    )
    print(f"{summary.added} orders added, {summary.skipped} rows skipped")


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a change log of inserts, updates and deletes into the orders table."""
    changes = read_files(spark, args.source, "order_changes")
    changed_months = maintenance.merge_order_changes(
        Warehouse(spark, args.warehouse).orders, changes
    )
    print(f"months changed: {', '.join(changed_months) or 'none'}")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the orders table into fewer, larger files."""
    Warehouse(spark, args.warehouse).orders.compact()


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the directories of superseded versions, which are no longer needed."""
    print(*superseded_folders(spark, args.location), sep="\n")


def _publish_kpis(spark: SparkSession, args: Namespace) -> None:
    """Publish and print the five KPI reports."""
    warehouse = Warehouse(spark, args.warehouse)
    suite_run = suites.run_kpi_suite(
        warehouse.orders.read(), warehouse.cities.read(), warehouse.kpi_results
    )
    _show_tables(suite_run.reports, args.rows)


def _publish_rca(spark: SparkSession, args: Namespace) -> None:
    """Publish and print the seven root-cause reports."""
    warehouse = Warehouse(spark, args.warehouse)
    _show_tables(
        suites.run_rca_suite(warehouse.orders.read(), warehouse.rca_results).reports,
        args.rows,
    )


def _publish_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard tables."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = dashboard.publish_dashboard(
        warehouse.orders.read(), warehouse.cities.read(), warehouse.dashboard
    )
    tables["kpi_cards"].show(truncate=False)


def _publish_dashboard_from_extract(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard tables directly from a raw extract."""
    extract = read_files(spark, args.source, "order_extract")
    dashboard.build_dashboard(extract, _load_cities(spark, args), args.output)[
        "kpi_cards"
    ].show(truncate=False)


def _publish_period_reports(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing weekly or monthly reports."""
    warehouse = Warehouse(spark, args.warehouse)
    reports = PeriodReports(spark, warehouse.period_reports, args.grain)
    period_starts = reports.publish(
        warehouse.orders.read(), args.first, args.last, args.rerun
    )
    print(f"periods published: {', '.join(period_starts) or 'none'}")


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the orders table as CSV files sorted by date and time."""
    print(
        f"exported to {export_orders(Warehouse(spark, args.warehouse).orders.read(), args.output)}"
    )


def _write_csv_reports(spark: SparkSession, args: Namespace) -> None:
    """Write the seven CSV reports directly from CSV exports."""
    summary = bundle.run_report_bundle(
        spark, _resolve_export_path(spark, args), _load_cities(spark, args), args.output
    )
    for name, count in summary.row_counts.items():
        print(f"{name}.csv: {count} rows")
    for name, value in summary.headline.items():
        print(f"{name}: {value}")


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as new files arrive."""
    table, job = _STREAMS[args.job]
    job(
        _read_source_stream(spark, args, table), args.output, every=args.every
    ).awaitTermination()


def _stream_cities(spark: SparkSession, args: Namespace) -> None:
    """Update the city ranking table as new feed files arrive."""
    feed = _read_source_stream(spark, args, "order_feed")
    kpis.refresh_city_performance(
        feed, _load_cities(spark, args), args.output, args.every
    ).awaitTermination()


def _stream_corrections(spark: SparkSession, args: Namespace) -> None:
    """Update the cancellation breakdown as new change log files arrive."""
    orders = read_files(spark, args.orders, "delivery_orders")
    changes = _read_source_stream(spark, args, "order_changes")
    corrections.stream_segment_corrections(
        orders, changes, args.output, every=args.every
    ).awaitTermination()


def _resolve_export_path(spark: SparkSession, args: Namespace) -> str:
    """Return the export path, raising ``FileNotFoundError`` if it contains no files.

    An empty directory is most likely a mistake, and loading it would overwrite every result with an empty one.
    """
    if list_exports(spark, args.exports).isEmpty():
        raise FileNotFoundError(f"there are no files in {args.exports}")
    return args.exports


def _read_source_stream(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    return stream_files(spark, args.source, table, args.files_per_batch)


def _load_cities(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_files(spark, args.cities, "city_dim")
        if args.cities
        else default_cities(spark)
    )


def _show_tables(tables: Mapping[str, DataFrame], num_rows: int) -> None:
    for name, df in tables.items():
        print(name)
        df.show(num_rows, truncate=False)
