"""Batch job entry points for a data directory. Each writes to a new scratch folder and reads its output back."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lastleg.functions.times import GRAINS
from lastleg.operators.shaping import normalize_numeric_types, union_tables
from lastleg.operators.staging import checkpoint
from lastleg.operators.totals import totals
from lastleg.plans import dashboard, maintenance, refresh, suites
from lastleg.plans.periods import PeriodReports
from lastleg.plans.publish import run_concurrently
from lastleg.plans.restatement import MonthlyMetrics
from lastleg.reports.partners import daily_partner_sketches, estimate_active_partners
from lastleg.schema import ORDER_COLUMNS
from lastleg.sources.csv_files import export_orders, read_published_export
from lastleg.sources.inputs import read_cities, read_orders, read_table
from lastleg.sources.stored import StoredTable
from lastleg.sources.warehouse import OrdersTable, Warehouse
from lastleg.sources.workspace import new_scratch_folder


def kpi_query_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five KPI reports and return their rows."""
    location = new_scratch_folder(spark, "kpi-results")
    suite_run = suites.run_kpi_suite(
        read_orders(spark, data_dir), read_cities(spark, data_dir), location
    )
    return normalize_numeric_types(suites.kpi_overview(suite_run))


def rca_query_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven root-cause reports and return their rows."""
    suite_run = suites.run_rca_suite(
        read_orders(spark, data_dir), new_scratch_folder(spark, "rca-results")
    )
    return suites.rca_overview(suite_run)


def dashboard_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard tables from the raw extract and return their main metrics."""
    extract_df = read_table(spark, data_dir, "order_extract")
    cities = read_cities(spark, data_dir)
    return dashboard.dashboard_overview(
        dashboard.build_dashboard(
            extract_df, cities, new_scratch_folder(spark, "dashboard")
        )
    )


def export_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all orders as sorted CSV files and read them back with their row positions."""
    location = new_scratch_folder(spark, "export")
    export_orders(read_orders(spark, data_dir), location)
    return read_published_export(spark, location)


def scheduled_period_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the headline report for every week and month from a single scan."""
    daily_totals_df = checkpoint(totals(read_orders(spark, data_dir), "order_date"))
    location = new_scratch_folder(spark, "period-reports")
    period_reports = [PeriodReports(spark, location, grain) for grain in GRAINS]
    run_concurrently(
        spark, [partial(reports.publish, daily_totals_df) for reports in period_reports]
    )
    return normalize_numeric_types(
        union_tables(reports.read() for reports in period_reports)
    )


def append_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new orders from the feed and return the resulting orders table."""
    table = _create_orders_table(spark, data_dir)
    maintenance.append_new_orders(table, read_table(spark, data_dir, "order_feed"))
    return table.read().selectExpr(*ORDER_COLUMNS)


def merge_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log and return the resulting orders table."""
    table = _create_orders_table(spark, data_dir)
    maintenance.merge_order_changes(table, read_table(spark, data_dir, "order_changes"))
    return table.read().selectExpr(*ORDER_COLUMNS, "last_change_id")


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all outputs from the stored orders, refresh them with the feed and change log, and return an overview."""
    location = new_scratch_folder(spark, "warehouse")
    warehouse = Warehouse(spark, location)
    warehouse.cities.replace(read_cities(spark, data_dir))
    warehouse.orders.replace(read_orders(spark, data_dir))
    refresh.update_outputs(spark, location)
    refresh.refresh(
        read_table(spark, data_dir, "order_feed"),
        read_table(spark, data_dir, "order_changes"),
        location,
    )
    return refresh.outputs_overview(spark, location)


def restate_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish metrics by month and city, restate them from the change log, and return the differences."""
    orders = read_orders(spark, data_dir)
    monthly_metrics = MonthlyMetrics(
        spark, new_scratch_folder(spark, "monthly-figures")
    )
    monthly_metrics.publish(orders)
    return normalize_numeric_types(
        monthly_metrics.restate(orders, read_table(spark, data_dir, "order_changes"))
    )


def approx_active_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a partner sketch per city and day, and use them to estimate distinct partners over longer periods."""
    sketch_table = StoredTable(spark, new_scratch_folder(spark, "partner-sketches"))
    sketch_table.replace(daily_partner_sketches(read_orders(spark, data_dir)))
    return estimate_active_partners(sketch_table.read())


def _create_orders_table(spark: SparkSession, data_dir: str) -> OrdersTable:
    table = OrdersTable(spark, new_scratch_folder(spark, "orders"))
    table.replace(read_orders(spark, data_dir))
    return table
