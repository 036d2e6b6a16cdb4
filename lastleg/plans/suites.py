"""KPI and root-cause report suites, each run as one job whose reports share a scan of the orders."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from lastleg.functions.measures import avg_delivery_time, cancellation_rate
from lastleg.operators.ranking import running_totals
from lastleg.operators.shaping import ReportSpec, union_reports, union_tables
from lastleg.operators.staging import checkpoint_measured
from lastleg.operators.totals import OrdersOrTotals, materialize_totals, totals
from lastleg.plans.publish import write_tables
from lastleg.reports import kpi, root_cause
from lastleg.sources.versions import publishing

KPI_LEVELS = {"month": ("month",), "city": ("city",), "hour": ("order_hour",)}
RCA_LEVELS = {
    "conditions": ("road_traffic_density", "weather_conditions", "multiple_deliveries"),
    "days": ("festival", "order_date"),
    "city": ("city",),
    "reason": ("cancellation_reason",),
}
_RATE_COLUMN = "cancellation_rate_pct"


class SuiteRun(NamedTuple):
    """A suite's published reports, keyed by name, and the shared aggregates they were built from."""

    reports: dict[str, DataFrame]
    levels: dict[str, DataFrame]


def run_kpi_suite(
    orders: DataFrame,
    cities: DataFrame,
    location: str,
    summary: OrdersOrTotals | None = None,
) -> SuiteRun:
    """Publish the five KPI reports to ``location``, replacing the previous version.

    ``summary`` holds the orders pre-aggregated by month, city and hour, or at a finer grain. If it is provided, only
    the leaderboard reads ``orders``, which may then be pre-aggregated by partner.
    """
    spark = orders.sparkSession
    levels = materialize_totals(orders if summary is None else summary, KPI_LEVELS)
    reports = {
        "headline_kpis": kpi.headline_kpis(levels["month"]),
        "monthly_trend": kpi.monthly_trend(levels["month"]),
        "city_performance": kpi.city_performance(levels["city"], cities),
        # Partner cardinality grows with order volume, so partners are excluded from the shared aggregates.
        "partner_leaderboard": kpi.partner_leaderboard(orders),
        "peak_hour_volume": kpi.peak_hour_volume(levels["hour"]),
    }
    with publishing(spark, location) as output_dir:
        return SuiteRun(write_tables(spark, reports, output_dir), levels)


def run_rca_suite(orders: OrdersOrTotals, location: str) -> SuiteRun:
    """Publish the seven root-cause reports to ``location``, replacing the previous version."""
    levels = materialize_totals(orders, RCA_LEVELS)
    spark = levels["city"].sparkSession
    reports = {
        "cancellations_by_traffic": root_cause.cancellations_by_traffic(
            levels["conditions"]
        ),
        "cancellations_by_weather": root_cause.cancellations_by_weather(
            levels["conditions"]
        ),
        "festival_effect": root_cause.festival_effect(levels["days"]),
        "cancellation_pareto": root_cause.cancellation_pareto(levels["reason"]),
        "traffic_weather_hotspots": root_cause.traffic_weather_hotspots(
            levels["conditions"]
        ),
        "delay_drivers": root_cause.delay_drivers(levels["conditions"]),
        "city_rca": root_cause.city_rca(levels["city"]),
    }
    with publishing(spark, location) as output_dir:
        return SuiteRun(write_tables(spark, reports, output_dir), levels)


def kpi_overview(run: SuiteRun) -> DataFrame:
    """Union the five KPI reports into one table with a common set of metrics."""
    city_ranks = run.reports["city_performance"].select("city", "revenue_rank")
    report_sources = {
        "headline": (totals(run.levels["month"]), "''"),
        "month": (kpi.with_revenue_growth(run.levels["month"], "month"), "month"),
        "city": (run.levels["city"].join(city_ranks, "city"), "city"),
        "hour": (run.levels["hour"], "string(order_hour)"),
    }
    combined = union_tables(
        df.selectExpr("*", f"'{report}' as report", f"{key_expr} as row_key")
        for report, (df, key_expr) in report_sources.items()
    )
    metrics = combined.select(
        "report",
        "row_key",
        "total_orders",
        cancellation_rate(),
        "revenue_inr",
        avg_delivery_time(),
        "revenue_growth_pct",
        "revenue_rank",
    )
    # The leaderboard covers delivered orders only, so its cancellation rate is always 0.
    partner_metrics = run.reports["partner_leaderboard"].selectExpr(
        "'partner' as report",
        "delivery_person_id as row_key",
        "delivered_orders as total_orders",
        f"0 as {_RATE_COLUMN}",
        "revenue_handled_inr as revenue_inr",
        "avg_delivery_time_min",
    )
    return union_tables([metrics, partner_metrics])


def rca_overview(run: SuiteRun) -> DataFrame:
    """Union the seven root-cause reports into one table, ranking each report's rows by its primary metric."""
    reports = run.reports
    traffic_col = "road_traffic_density"
    weather_col = "weather_conditions"
    reasons = reports["cancellation_pareto"]
    delays = reports["delay_drivers"]
    report_specs = {
        "traffic": ReportSpec(
            reports["cancellations_by_traffic"], [traffic_col], _RATE_COLUMN
        ),
        "weather": ReportSpec(
            reports["cancellations_by_weather"], [weather_col], _RATE_COLUMN
        ),
        "festival": ReportSpec(reports["festival_effect"], ["festival"], _RATE_COLUMN),
        "city": ReportSpec(
            run.levels["city"].select("*", cancellation_rate()), ["city"], _RATE_COLUMN
        ),
        "reason": ReportSpec(
            reasons, ["cancellation_reason"], "pct_of_cancellations", "occurrences"
        ),
        "delay": ReportSpec(
            delays,
            root_cause.DELAY_GROUP_KEYS,
            "avg_delivery_time_min",
            "delivered_orders",
        ),
        "hotspot": ReportSpec(
            reports["traffic_weather_hotspots"],
            [traffic_col, weather_col],
            _RATE_COLUMN,
        ),
    }
    combined, stats = checkpoint_measured(union_reports(report_specs))
    order_by = ["figure is null", "-figure", "key_1", "key_2"]
    ranked = running_totals(
        combined, order_by, {"position": "1"}, ["report"], stats["row_count"]
    )
    return ranked.selectExpr("report", "position", "key_1", "key_2", "orders", "figure")
