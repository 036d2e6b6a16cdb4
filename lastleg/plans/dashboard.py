"""Publish all dashboard tables as one consistent dataset."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lastleg.operators.shaping import union_tables
from lastleg.operators.totals import OrdersOrTotals, materialize_totals
from lastleg.plans.publish import write_tables
from lastleg.quality.validation import valid_orders
from lastleg.reports import dashboard, kpi, root_cause
from lastleg.reports.detail import enrich_orders
from lastleg.sources.stored import StoredTable
from lastleg.sources.versions import publishing
from lastleg.sources.warehouse import cluster_orders

_DETAIL_TABLE = "order_detail"
DASHBOARD_LEVELS = {
    **dashboard.CHART_LEVELS,
    "conditions": (*dashboard.DRIVER_BLOCKS, "multiple_deliveries"),
}


def build_dashboard(
    extract_df: DataFrame, cities: DataFrame, location: str
) -> dict[str, DataFrame]:
    """Publish the dashboard from a raw text extract, keeping the first valid record per order id."""
    return publish_dashboard(valid_orders(extract_df, ["row_id"]), cities, location)


def publish_dashboard(
    orders: DataFrame, cities: DataFrame, location: str
) -> dict[str, DataFrame]:
    """Atomically publish all tables at ``location`` and return them. Readers see the previous version until commit.

    Summary tables are unrounded because the dashboard rounds for display; cards and charts are display-ready.
    """
    detail = detail_table(orders.sparkSession, location)
    detail.replace(cluster_orders(enrich_orders(orders, cities)))
    return publish_with_detail(detail, detail.read(), cities, location)


def detail_table(
    spark: SparkSession, location: str, partition_by: Sequence[str] = ("month",)
) -> StoredTable:
    """Return the dashboard's order detail table. Dashboard readers only see writes once they are published."""
    return StoredTable(spark, f"{location}/{_DETAIL_TABLE}", partition_by)


def publish_with_detail(
    detail: StoredTable, source: OrdersOrTotals, cities: DataFrame, location: str
) -> dict[str, DataFrame]:
    """Publish the current snapshot of ``detail`` with summaries of ``source``, which holds its orders or their totals."""
    spark = cities.sparkSession
    level_totals = materialize_totals(source, DASHBOARD_LEVELS)
    reasons_df = root_cause.cancellation_reasons(level_totals["reason"], rounded=False)
    summaries = {
        "city_lookup": cities,
        "kpi_summary": kpi.headline_kpis(level_totals["month"], rounded=False),
        "monthly_trend": kpi.monthly_trend(level_totals["month"], rounded=False),
        "city_performance": dashboard.city_table(
            level_totals["city"], cities, rounded=False
        ),
        "cancellation_drivers": dashboard.cancellation_driver_blocks(
            level_totals["conditions"], rounded=False
        ),
        "cancellation_reasons": reasons_df,
        "delay_drivers": dashboard.delay_driver_grid(
            level_totals["conditions"], rounded=False
        ),
        "kpi_cards": dashboard.kpi_cards(level_totals["month"]),
        "chart_series": dashboard.chart_points(level_totals, reasons_df),
    }
    with publishing(
        spark, location, snapshots={_DETAIL_TABLE: detail.snapshot()}
    ) as folder:
        return {_DETAIL_TABLE: detail.read(), **write_tables(spark, summaries, folder)}


def dashboard_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the main metrics of the published tables as ``sheet``, ``label`` and ``value`` rows."""
    summary_df = tables["kpi_summary"]
    metrics_df = summary_df.selectExpr(
        *(f"double({name}) as {name}" for name in summary_df.columns)
    )
    driver_sheet_expr = (
        "concat('rca_', regexp_extract(dimension, 'traffic|weather|festival', 0))"
    )
    delay_label_expr = "concat(road_traffic_density, '|', multiple_deliveries)"
    sheet_specs = (
        (
            metrics_df.unpivot([], None, "figure", "amount"),
            "'kpi_summary'",
            "figure",
            "amount",
        ),
        (tables["monthly_trend"], "'monthly_trend'", "month", "revenue_inr"),
        (tables["city_performance"], "'city_performance'", "city", "revenue_inr"),
        (
            tables["cancellation_drivers"],
            driver_sheet_expr,
            "segment_value",
            "cancellation_rate_pct",
        ),
        (
            tables["cancellation_reasons"],
            "'cancellation_reasons'",
            "cancellation_reason",
            "occurrences",
        ),
        (
            tables["delay_drivers"],
            "'delay_drivers'",
            delay_label_expr,
            "avg_delivery_time_min",
        ),
    )
    return union_tables(
        df.selectExpr(
            f"{sheet} as sheet", f"{label} as label", f"double({value}) as value"
        )
        for df, sheet, label, value in sheet_specs
    )
