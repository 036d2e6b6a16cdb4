"""Incremental refresh between rebuilds: ingest new orders and corrections, and update every output.

The dashboard's order detail and a table of additive totals are partitioned into the same slices as the stored orders,
and only changed slices are recomputed. All reports are then built from the totals. Outside the changed slices, a run
scans only a few columns: the order ids and, in one pass, those for the partner leaderboard and final reconciliation.
"""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from lastleg.functions.measures import cancellation_rate
from lastleg.operators.shaping import union_tables
from lastleg.operators.staging import checkpoint
from lastleg.operators.totals import (
    roll_up_totals,
    split_levels,
    totals,
    totals_by_level,
)
from lastleg.plans.bundle import BUNDLE_LEVELS, read_report, write_report_bundle
from lastleg.plans.dashboard import DASHBOARD_LEVELS, detail_table, publish_with_detail
from lastleg.plans.maintenance import append_new_orders, merge_order_changes
from lastleg.plans.publish import read_published, run_concurrently
from lastleg.plans.rebuild import cross_check
from lastleg.plans.suites import KPI_LEVELS, RCA_LEVELS, run_kpi_suite, run_rca_suite
from lastleg.reports.detail import enrich_orders
from lastleg.reports.root_cause import SEGMENT_DIMENSIONS
from lastleg.sources.stored import StoredTable
from lastleg.sources.versions import CommitLog
from lastleg.sources.warehouse import SLICE_KEYS, Warehouse

log = logging.getLogger(__name__)

# All report grouping keys except the partner. Keys that no report combines are in separate grouping sets, since
# grouping by all of them at once yields nearly one row per order.
_SLICE_LEVELS = {
    "times": (*SLICE_KEYS, "order_date", "order_hour", "festival"),
    "conditions": (*SLICE_KEYS, *SEGMENT_DIMENSIONS, "multiple_deliveries"),
    "reasons": (*SLICE_KEYS, "cancellation_reason"),
}

# Levels recomputed from all stored orders: partner cardinality is too high to store per slice, and the final
# reconciliation must be independent of the totals that the outputs were built from.
_RECOMPUTED_LEVELS = {"partner": ("delivery_person_id",), "month": ("month",)}


def refresh(feed: DataFrame, changes: DataFrame, location: str) -> list[str]:
    """Ingest ``feed`` and ``changes`` into the warehouse at ``location``, then run :func:`update_outputs`.

    The feed only inserts orders with new ids. An order's highest ``change_id`` overrides both the feed and the stored
    order. The result does not depend on how rows are batched across runs, their arrival order or redelivery.
    """
    spark = feed.sparkSession
    orders = Warehouse(spark, location).orders
    merge_order_changes(orders, changes)
    append_new_orders(orders, feed)
    return update_outputs(spark, location)


def update_outputs(spark: SparkSession, location: str) -> list[str]:
    """Sync the results, report files and dashboard with the stored orders, and return the recomputed slices.

    Stale slices are detected by comparing each table with its snapshot from the last successful run, so this also
    recovers from interrupted runs and picks up writes by other jobs. Raises if the outputs then fail to reconcile.
    """
    warehouse = Warehouse(spark, location)
    commit_log = CommitLog(spark, f"{location}/refreshed")
    totals_table = StoredTable(spark, f"{location}/level_totals", SLICE_KEYS)
    detail = detail_table(spark, warehouse.dashboard, SLICE_KEYS)
    sliced_tables = {
        "orders": warehouse.orders.stored,
        "totals": totals_table,
        "detail": detail,
    }

    last_run = commit_log.current()
    cities_snapshot = warehouse.cities.snapshot()
    # A changed city lookup can affect any order's region, so it invalidates all slices.
    baseline = last_run if last_run.get("cities") == cities_snapshot else {}
    stale_slices = set().union(
        *(
            table.changed_since(baseline.get(name, {}))
            for name, table in sliced_tables.items()
        )
    )
    if stale_slices or not baseline:
        _derive_slices(warehouse, stale_slices, totals_table, detail)
        recomputed_totals = _recompute_totals(warehouse.orders.read())
        _publish_outputs(
            warehouse, totals_table.read(), recomputed_totals["partner"], detail
        )
        cross_check(spark, location, recomputed_totals["month"])
    else:
        cross_check(spark, location)
    commit_log.commit(
        last_run,
        cities=cities_snapshot,
        **{name: table.snapshot() for name, table in sliced_tables.items()},
    )
    log.info(
        "Brought the outputs up to date with %d slices of orders", len(stale_slices)
    )
    return sorted(stale_slices)


def outputs_overview(spark: SparkSession, location: str) -> DataFrame:
    """Read order count, cancellation rate and revenue from each ``output``, with a representative key as ``label``."""
    warehouse = Warehouse(spark, location)
    daily_totals_df = totals(warehouse.orders.read(), "order_date").select(
        "*", cancellation_rate()
    )
    traffic_df = read_published(
        spark, warehouse.rca_results, "cancellations_by_traffic"
    )
    # The dashboard's rate is an unrounded double. Recover the cancelled count so the rate can be rounded exactly.
    dashboard_df = (
        read_published(spark, warehouse.dashboard, "city_performance")
        .withColumn(
            "cancelled_orders",
            expr("bigint(round(cancellation_rate_pct * total_orders / 100))"),
        )
        .withColumn("cancellation_rate_pct", cancellation_rate())
    )
    outputs = {
        "orders_table": (daily_totals_df, "order_date"),
        "kpi_results": (
            read_published(spark, warehouse.kpi_results, "city_performance"),
            "city",
        ),
        "rca_results": (
            traffic_df.withColumn("revenue_inr", lit(None)),
            "road_traffic_density",
        ),
        "report_files": (
            read_report(spark, warehouse.report_files, "monthly_trend"),
            "month",
        ),
        "dashboard": (dashboard_df, "city"),
    }
    return union_tables(
        df.selectExpr(
            f"'{name}' as output",
            f"string({label_column}) as label",
            "bigint(total_orders) as total_orders",
            "double(cancellation_rate_pct) as cancellation_rate_pct",
            "double(revenue_inr) as revenue_inr",
        )
        for name, (df, label_column) in outputs.items()
    )


def _derive_slices(
    warehouse: Warehouse,
    slices: Collection[str],
    totals_table: StoredTable,
    detail: StoredTable,
) -> None:
    orders = warehouse.orders.stored.read(slices).filter("not is_deleted")
    enriched_df = enrich_orders(orders, warehouse.cities.read(), "slice")
    run_concurrently(
        orders.sparkSession,
        [
            lambda: totals_table.replace(
                totals_by_level(orders, _SLICE_LEVELS).hint("rebalance", *SLICE_KEYS),
                slices,
            ),
            lambda: detail.replace(enriched_df, slices, clustered=True),
        ],
    )


def _recompute_totals(orders: DataFrame) -> dict[str, DataFrame]:
    # Drop unused measures explicitly, since Spark cannot prune columns across a checkpoint.
    totals_df = totals_by_level(orders, _RECOMPUTED_LEVELS).drop(
        "booked_inr", "lost_value_inr"
    )
    return split_levels(checkpoint(totals_df), _RECOMPUTED_LEVELS)


def _publish_outputs(
    warehouse: Warehouse,
    slice_totals_df: DataFrame,
    partner_totals_df: DataFrame,
    detail: StoredTable,
) -> None:
    cities = warehouse.cities.read()
    rollups = roll_up_totals(
        slice_totals_df,
        _SLICE_LEVELS,
        [KPI_LEVELS, RCA_LEVELS, BUNDLE_LEVELS, DASHBOARD_LEVELS],
    )
    run_concurrently(
        cities.sparkSession,
        [
            lambda: run_kpi_suite(
                partner_totals_df, cities, warehouse.kpi_results, rollups
            ),
            lambda: run_rca_suite(rollups, warehouse.rca_results),
            lambda: write_report_bundle(rollups, cities, warehouse.report_files),
            lambda: publish_with_detail(detail, rollups, cities, warehouse.dashboard),
        ],
    )
