"""Recurring report job that writes seven summary tables as CSV files for spreadsheets or email."""

import logging
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from lastleg.functions.measures import MEASURED_COLUMNS
from lastleg.operators.shaping import ReportSpec, union_reports, union_tables
from lastleg.operators.staging import checkpoint
from lastleg.operators.totals import OrdersOrTotals, materialize_totals
from lastleg.plans.publish import run_concurrently
from lastleg.quality.validation import valid_orders
from lastleg.reports import kpi, root_cause
from lastleg.reports.root_cause import DELAY_GROUP_KEYS, SEGMENT_DIMENSIONS
from lastleg.sources.csv_files import read_csv_file, write_csv_file
from lastleg.sources.landing import read_exports
from lastleg.sources.numbering import FILE_ORDER_COLUMNS

log = logging.getLogger(__name__)

# Downstream spreadsheets depend on these file names and headers.
REPORT_HEADERS = {
    "headline_kpis": (
        "total_orders",
        "delivered_orders",
        "cancelled_orders",
        "cancellation_rate_pct",
        "revenue_inr",
        "avg_order_value_inr",
        "avg_delivery_time_min",
    ),
    "monthly_trend": (
        "month",
        "total_orders",
        "cancelled_orders",
        "revenue_inr",
        "cancellation_rate_pct",
        "revenue_growth_pct",
    ),
    "city_performance": (
        "region",
        "city",
        "total_orders",
        "cancellation_rate_pct",
        "revenue_inr",
        "revenue_rank",
    ),
    "rca_cancellations_by_segment": (
        "dimension",
        "segment_value",
        "total_orders",
        "cancellation_rate_pct",
    ),
    "cancellation_reasons": (
        "cancellation_reason",
        "occurrences",
        "pct_of_cancellations",
        "cumulative_pct",
    ),
    "delay_drivers": (
        *DELAY_GROUP_KEYS,
        "delivered_orders",
        "avg_delivery_time_min",
        "delay_rank",
    ),
    "peak_hour_volume": ("order_hour", "total_orders", "cancellation_rate_pct"),
}

_CONDITION_COLUMNS = (*SEGMENT_DIMENSIONS, "multiple_deliveries")
# City has its own level: no report combines it with another condition, and grouping them together would produce
# far more rows than all other levels.
BUNDLE_LEVELS = {
    "time": ("month", "order_hour"),
    "city": ("city",),
    "conditions": tuple(key for key in _CONDITION_COLUMNS if key != "city"),
    "reason": ("cancellation_reason",),
}
_REQUIRED_COLUMNS = (
    "order_date",
    "order_time",
    *_CONDITION_COLUMNS,
    "cancellation_reason",
    *MEASURED_COLUMNS,
)


class BundleSummary(NamedTuple):
    """Data row count per file and headline KPIs for one run."""

    row_counts: dict[str, int]
    headline: dict[str, Any]


def run_report_bundle(
    spark: SparkSession, input_path: str, cities: DataFrame, output_dir: str
) -> BundleSummary:
    """Write the bundle directly from CSV exports, keeping the first valid record per order id."""
    orders = valid_orders(
        read_exports(spark, input_path), FILE_ORDER_COLUMNS, _REQUIRED_COLUMNS
    )
    return write_report_bundle(orders, cities, output_dir)


def write_report_bundle(
    orders: OrdersOrTotals, cities: DataFrame, output_dir: str
) -> BundleSummary:
    """Write the seven reports to ``<output_dir>/<name>.csv`` from one scan, overwriting existing files."""
    reports = build_bundle_reports(orders, cities)
    write_actions = [
        partial(_write_and_count, report, f"{output_dir}/{name}.csv")
        for name, report in reports.items()
    ]
    headline, *row_counts = run_concurrently(
        cities.sparkSession, [reports["headline_kpis"].first, *write_actions]
    )
    summary = BundleSummary(dict(zip(reports, row_counts)), headline.asDict())
    log.info("Wrote reports to %s: %s", output_dir, summary)
    return summary


def build_bundle_reports(
    orders: OrdersOrTotals, cities: DataFrame
) -> dict[str, DataFrame]:
    """Build the reports for CSV output, excluding null-key groups and ranking delays by the rounded mean."""
    level_totals = materialize_totals(orders, BUNDLE_LEVELS)
    delays_df = root_cause.delay_drivers(
        level_totals["conditions"].dropna(subset=DELAY_GROUP_KEYS)
    )
    delays_df = delays_df.withColumn("delay_rank", col("delay_rank_rounded"))
    # The union fills a level's missing dimensions with null. This only affects null segments, which are filtered out.
    segments_df = root_cause.cancellations_by_segment(
        union_tables([level_totals["conditions"], level_totals["city"]])
    )
    reports = {
        "headline_kpis": kpi.headline_kpis(level_totals["time"]),
        "monthly_trend": kpi.monthly_trend(level_totals["time"]),
        "city_performance": kpi.city_performance(level_totals["city"], cities),
        "rca_cancellations_by_segment": segments_df.filter("segment_value is not null"),
        # Free-text cardinality grows with order volume, so checkpoint to sort in parallel before the single-task write.
        "cancellation_reasons": checkpoint(
            root_cause.cancellation_reasons(level_totals["reason"])
        ),
        "delay_drivers": delays_df.orderBy("delay_rank", *DELAY_GROUP_KEYS),
        "peak_hour_volume": kpi.peak_hour_volume(level_totals["time"]).filter(
            "order_hour is not null"
        ),
    }
    return {
        name: report.selectExpr(*REPORT_HEADERS[name])
        for name, report in reports.items()
    }


def read_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read one report file with all columns as strings."""
    return read_csv_file(
        spark,
        f"{output_dir}/{name}.csv",
        ", ".join(f"{column} string" for column in REPORT_HEADERS[name]),
    )


def bundle_overview(spark: SparkSession, output_dir: str) -> DataFrame:
    """Union the data rows of all report files, with each row's keys, order count and main metric."""
    report_columns = {
        "headline_kpis": ([], "revenue_inr"),
        "monthly_trend": (["month"], "revenue_inr"),
        "city_performance": (["region", "city"], "revenue_inr"),
        "rca_cancellations_by_segment": (
            ["dimension", "segment_value"],
            "cancellation_rate_pct",
        ),
        "cancellation_reasons": (
            ["cancellation_reason"],
            "pct_of_cancellations",
            "occurrences",
        ),
        "delay_drivers": (
            DELAY_GROUP_KEYS,
            "avg_delivery_time_min",
            "delivered_orders",
        ),
        "peak_hour_volume": (["order_hour"], "cancellation_rate_pct"),
    }
    return union_reports(
        {
            name: ReportSpec(read_report(spark, output_dir, name), *columns)
            for name, columns in report_columns.items()
        }
    )


def _write_and_count(report: DataFrame, path: str) -> int:
    observation = Observation()
    write_csv_file(report.observe(observation, expr("count(*) as row_count")), path)
    return observation.get["row_count"]
