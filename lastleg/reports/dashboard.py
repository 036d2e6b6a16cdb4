"""Dashboard-ready tables: fixed segments, business sort order, KPI cards and chart series."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lastleg.functions.measures import cancellation_rate
from lastleg.functions.text import format_display_value, category_position, quote
from lastleg.operators.joins import reindex_counts
from lastleg.operators.shaping import union_tables
from lastleg.operators.staging import checkpoint
from lastleg.operators.totals import segment_totals, materialize_totals, totals
from lastleg.reports.kpi import city_performance, headline_kpis
from lastleg.reports.root_cause import (
    DELAY_GROUP_KEYS,
    cancellation_reasons,
    delay_drivers,
)
from lastleg.schema import FESTIVAL_FLAGS, TRAFFIC_LEVELS, WEATHER_CONDITIONS

# Front-page KPI cards as (label, metric column, display format).
KPI_CARDS = (
    ("Total Orders", "total_orders", "count"),
    ("Revenue (INR)", "revenue_inr", "money"),
    ("Cancellation Rate", "cancellation_rate_pct", "percent"),
    ("Avg Delivery Time (min)", "avg_delivery_time_min", "minutes"),
)

# Maps each dimension to the segments its block always shows; None shows the values present in the data.
DRIVER_BLOCKS = {
    "road_traffic_density": TRAFFIC_LEVELS,
    "weather_conditions": None,
    "festival": FESTIVAL_FLAGS,
}

CHART_LEVELS = {
    "month": ("month",),
    "city": ("city",),
    "traffic": ("road_traffic_density",),
    "reason": ("cancellation_reason",),
}


def kpi_cards(orders: DataFrame) -> DataFrame:
    """Return the four front-page KPIs as rows, each with its formatted display value."""
    stack_args = ", ".join(
        f"{position}L, {quote(label)}, double({metric}), {format_display_value(metric, display_format)}"
        for position, (label, metric, display_format) in enumerate(KPI_CARDS, start=1)
    )
    return headline_kpis(orders).selectExpr(
        f"stack({len(KPI_CARDS)}, {stack_args}) as (position, label, value, display)"
    )


def city_table(orders: DataFrame, cities: DataFrame, rounded: bool = True) -> DataFrame:
    """Return KPIs for each city with orders, sorted by name. Unmatched cities are ranked too, but have no region."""
    return (
        city_performance(orders, cities, keep_unmatched=True, rounded=rounded)
        .selectExpr(
            "city",
            "region",
            "total_orders",
            "cancellation_rate_pct",
            "revenue_inr",
            "revenue_rank",
        )
        .orderBy("city")
    )


def cancellation_driver_blocks(orders: DataFrame, rounded: bool = True) -> DataFrame:
    """Break down cancellations by traffic, weather and festival. Predefined segments appear even without orders."""
    segment_cols = ("segment_value", "total_orders", "cancelled_orders")
    segments = checkpoint(
        segment_totals(orders, list(DRIVER_BLOCKS)).selectExpr(
            "dimension", *segment_cols
        )
    )

    def build_block(dimension: str) -> DataFrame:
        observed = segments.filter(
            f"dimension = {quote(dimension)} and segment_value is not null"
        )
        categories = DRIVER_BLOCKS[dimension]
        indexed = (
            reindex_counts(observed, "segment_value", categories)
            if categories
            else _with_position(observed, "segment_value")
        )
        return indexed.selectExpr(
            f"{quote(dimension)} as dimension", "position", *segment_cols
        )

    return (
        union_tables(map(build_block, DRIVER_BLOCKS))
        .select("*", cancellation_rate(rounded))
        .orderBy(expr(category_position("dimension", DRIVER_BLOCKS)), "position")
    )


def traffic_weather_heatmap(orders: DataFrame, min_orders: int = 20) -> DataFrame:
    """Pivot cancellation rates to one row per known traffic level and one column per known weather condition.

    Cells with fewer than ``min_orders`` orders are null.
    """
    cells = totals(orders, "road_traffic_density", "weather_conditions").filter(
        f"total_orders >= {min_orders}"
    )
    pivoted = (
        reindex_counts(cells, "road_traffic_density", TRAFFIC_LEVELS)
        .select("*", cancellation_rate())
        .groupBy("position", "road_traffic_density")
        .pivot("weather_conditions", list(WEATHER_CONDITIONS))
        .max("cancellation_rate_pct")
    )
    return pivoted.withColumnsRenamed(
        {weather: f"{weather.lower()}_pct" for weather in WEATHER_CONDITIONS}
    ).orderBy("position")


def delay_driver_grid(orders: DataFrame, rounded: bool = True) -> DataFrame:
    """Return average delivery time by known traffic level (Low to Jam) and observed ``multiple_deliveries`` value."""
    traffic_position = category_position("road_traffic_density", TRAFFIC_LEVELS)
    cells = delay_drivers(
        orders.filter(
            f"{traffic_position} is not null and multiple_deliveries is not null"
        ),
        rounded,
    )
    return (
        _with_position(cells, traffic_position, "multiple_deliveries")
        .selectExpr(
            "position",
            *DELAY_GROUP_KEYS,
            "delivered_orders",
            "avg_delivery_time_min",
            "delay_rank",
        )
        .orderBy("position")
    )


def chart_series(orders: DataFrame) -> DataFrame:
    """Return the data points of the four charts in display order, using a single scan of ``orders``."""
    levels = materialize_totals(orders, CHART_LEVELS)
    return chart_points(levels, cancellation_reasons(levels["reason"]))


def chart_points(levels: Mapping[str, DataFrame], reasons: DataFrame) -> DataFrame:
    """Build the :func:`chart_series` output from :data:`CHART_LEVELS` totals and ranked cancellation ``reasons``."""
    traffic_totals = reindex_counts(
        levels["traffic"], "road_traffic_density", TRAFFIC_LEVELS
    )
    traffic_rates = traffic_totals.select("*", cancellation_rate())
    charts = {
        "orders_by_month": (
            _with_position(levels["month"], "month"),
            "month",
            "total_orders",
        ),
        "revenue_by_city": (
            _with_position(levels["city"], "city"),
            "city",
            "revenue_inr",
        ),
        "rate_by_traffic": (
            traffic_rates,
            "road_traffic_density",
            "cancellation_rate_pct",
        ),
        "cancellations_by_reason": (reasons, "cancellation_reason", "occurrences"),
    }
    return union_tables(
        df.selectExpr(
            f"{quote(name)} as chart",
            "position",
            f"{category_col} as category",
            f"double({value_col}) as value",
        )
        for name, (df, category_col, value_col) in charts.items()
    ).orderBy(expr(category_position("chart", charts)), "position")


def _with_position(summary: DataFrame, *order: str) -> DataFrame:
    return summary.selectExpr(
        "*", f"bigint(row_number() over (order by {', '.join(order)})) as position"
    )
