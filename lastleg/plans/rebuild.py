"""End-to-end rebuild pipeline: load, KPI and root-cause results, report files and dashboard."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lastleg.functions.measures import cancellation_rate
from lastleg.operators.shaping import union_tables
from lastleg.operators.staging import checkpoint_measured
from lastleg.operators.totals import totals
from lastleg.plans.bundle import read_report, write_report_bundle
from lastleg.plans.dashboard import publish_dashboard
from lastleg.plans.load import load_orders
from lastleg.plans.publish import read_published
from lastleg.plans.suites import run_kpi_suite, run_rca_suite
from lastleg.sources.landing import list_exports
from lastleg.sources.versions import CommitLog
from lastleg.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class OutputMismatchError(Exception):
    """Raised when the outputs disagree on order counts, cancellation rates or revenue."""


def rebuild(
    spark: SparkSession, input_folder: str, cities: DataFrame, location: str
) -> DataFrame:
    """Rebuild every output under ``location`` from CSV exports, and return the result of :func:`cross_check`.

    Completed stages are recorded, so an interrupted run resumes at the first unfinished stage. The pipeline
    restarts from the beginning if the input files or city lookup have changed, or if the last run completed.
    """
    warehouse = Warehouse(spark, location)
    read_orders = warehouse.orders.read
    read_cities = warehouse.cities.read
    stages = {
        "load": lambda: load_orders(spark, input_folder, cities, location),
        "kpi_results": lambda: run_kpi_suite(
            read_orders(), read_cities(), warehouse.kpi_results
        ),
        "rca_results": lambda: run_rca_suite(read_orders(), warehouse.rca_results),
        "report_files": lambda: write_report_bundle(
            read_orders(), read_cities(), warehouse.report_files
        ),
        "dashboard": lambda: publish_dashboard(
            read_orders(), read_cities(), warehouse.dashboard
        ),
    }
    commit_log = CommitLog(spark, f"{location}/progress")
    progress = commit_log.current()
    fingerprint = _fingerprint(list_exports(spark, input_folder), cities)
    if progress.get("input") != fingerprint or progress["complete"]:
        progress = commit_log.commit(
            progress, input=fingerprint, finished=[], complete=False
        )
    for name, run_stage in stages.items():
        if name in progress["finished"]:
            log.info("Stage %s was finished by an earlier run", name)
            continue
        run_stage()
        progress = commit_log.commit(progress, finished=[*progress["finished"], name])
    monthly_df = cross_check(spark, location)
    commit_log.commit(progress, complete=True)
    return monthly_df


def cross_check(
    spark: SparkSession, location: str, monthly_totals_df: DataFrame | None = None
) -> DataFrame:
    """Reconcile and return each output's monthly order count, cancellation rate and revenue. Raises on a mismatch.

    Pass ``monthly_totals_df`` to avoid another scan if the stored orders have just been aggregated by month.
    """
    warehouse = Warehouse(spark, location)
    source_df = (
        warehouse.orders.read() if monthly_totals_df is None else monthly_totals_df
    )
    outputs = {
        "orders_table": totals(source_df, "month").select("*", cancellation_rate()),
        "kpi_results": read_published(spark, warehouse.kpi_results, "monthly_trend"),
        "report_files": read_report(spark, warehouse.report_files, "monthly_trend"),
        "dashboard": read_published(
            spark, warehouse.dashboard, "monthly_trend"
        ).withColumn("cancellation_rate_pct", cancellation_rate()),
    }
    monthly_df, metrics = checkpoint_measured(
        union_tables(
            df.selectExpr(
                f"'{name}' as output",
                "month",
                "bigint(total_orders) as total_orders",
                "cast(cancellation_rate_pct as decimal(5,2)) as cancellation_rate_pct",
                "cast(revenue_inr as decimal(18,2)) as revenue_inr",
            )
            for name, df in outputs.items()
        ),
        orders="coalesce(sum(if(output = 'orders_table', total_orders, 0)), 0)",
    )
    matches_df = monthly_df.groupBy(*monthly_df.columns[1:]).agg(
        expr("collect_set(output) as outputs")
    )
    if mismatch := matches_df.filter(f"array_size(outputs) != {len(outputs)}").first():
        raise OutputMismatchError(f"only some outputs show {mismatch.asDict()}")
    traffic_df = read_published(
        spark, warehouse.rca_results, "cancellations_by_traffic"
    )
    if (rca_order_count := totals(traffic_df).first().total_orders) != metrics[
        "orders"
    ]:
        raise OutputMismatchError(
            f"the root-cause results cover {rca_order_count} of {metrics['orders']} orders"
        )
    return monthly_df


def _fingerprint(*dfs: DataFrame) -> str:
    """Return an order-independent checksum of all rows in the DataFrames."""
    hashes_df = union_tables(
        df.selectExpr("cast(xxhash64(*) as decimal(20,0)) as row_hash") for df in dfs
    )
    return str(hashes_df.selectExpr("sum(row_hash)").first()[0])
