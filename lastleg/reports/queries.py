"""Report entry points that read their input tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastleg.operators.shaping import normalize_numeric_types
from lastleg.reports import (
    capacity,
    cities,
    dashboard,
    delivery_times,
    detail,
    kpi,
    partners,
    root_cause,
    sales,
)
from lastleg.sources.inputs import read_cities, read_orders, read_table


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall order counts, cancellation rate, revenue, mean order value and mean delivery time."""
    return normalize_numeric_types(kpi.headline_kpis(read_orders(spark, data_dir)))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly orders, cancellations, revenue and revenue growth."""
    return normalize_numeric_types(kpi.monthly_trend(read_orders(spark, data_dir)))


def city_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by revenue, excluding those missing from the lookup table."""
    return normalize_numeric_types(
        kpi.city_performance(read_orders(spark, data_dir), read_cities(spark, data_dir))
    )


def partner_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 partners by deliveries, with mean rating, mean delivery time and revenue."""
    return normalize_numeric_types(
        kpi.partner_leaderboard(read_orders(spark, data_dir))
    )


def peak_hour_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and cancellation rate by hour of day."""
    return normalize_numeric_types(kpi.peak_hour_volume(read_orders(spark, data_dir)))


def status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of orders by status."""
    return normalize_numeric_types(kpi.status_profile(read_orders(spark, data_dir)))


def cancellations_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation rate by traffic level."""
    return normalize_numeric_types(
        root_cause.cancellations_by_traffic(read_orders(spark, data_dir))
    )


def cancellations_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation rate by weather condition."""
    return normalize_numeric_types(
        root_cause.cancellations_by_weather(read_orders(spark, data_dir))
    )


def festival_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily demand and cancellation rate between festival and non-festival days."""
    return normalize_numeric_types(
        root_cause.festival_effect(read_orders(spark, data_dir))
    )


def traffic_weather_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 traffic and weather combinations with the highest cancellation rate."""
    return normalize_numeric_types(
        root_cause.traffic_weather_hotspots(read_orders(spark, data_dir))
    )


def city_rca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation rate and mean delivery time per city."""
    return normalize_numeric_types(root_cause.city_rca(read_orders(spark, data_dir)))


def cancellations_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation rate for each traffic level, weather condition, festival flag and city in one table."""
    return normalize_numeric_types(
        root_cause.cancellations_by_segment(read_orders(spark, data_dir))
    )


def cancellation_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a Pareto analysis of cancellation reasons, including cancellations with no reason."""
    return normalize_numeric_types(
        root_cause.cancellation_pareto(read_orders(spark, data_dir))
    )


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-null cancellation reasons with row numbers and cumulative percentages."""
    return normalize_numeric_types(
        root_cause.cancellation_reasons(read_orders(spark, data_dir))
    )


def delay_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank combinations of traffic level and concurrent delivery count by mean delivery time."""
    return normalize_numeric_types(
        root_cause.delay_drivers(read_orders(spark, data_dir))
    )


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's four KPI cards."""
    return dashboard.kpi_cards(read_orders(spark, data_dir))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the dashboard's four charts."""
    return dashboard.chart_series(read_orders(spark, data_dir))


def city_performance_all_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by revenue, including those missing from the lookup table."""
    return normalize_numeric_types(
        dashboard.city_table(read_orders(spark, data_dir), read_cities(spark, data_dir))
    )


def cancellation_driver_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's cancellation breakdowns by traffic, weather and festival flag."""
    return normalize_numeric_types(
        dashboard.cancellation_driver_blocks(read_orders(spark, data_dir))
    )


def traffic_weather_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellation rates as a matrix of traffic level by weather condition."""
    return normalize_numeric_types(
        dashboard.traffic_weather_heatmap(read_orders(spark, data_dir))
    )


def delay_driver_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's delay table in display order."""
    return normalize_numeric_types(
        dashboard.delay_driver_grid(read_orders(spark, data_dir))
    )


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders enriched with region, cancellation flag, month and hour."""
    return detail.enrich_orders(
        read_orders(spark, data_dir), read_cities(spark, data_dir)
    )


def order_drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders cancelled in traffic jams during storms or sandstorms from March to June 2026."""
    return detail.drill_through(
        read_orders(spark, data_dir),
        first=date(2026, 3, 1),
        last=date(2026, 6, 30),
        order_status="Cancelled",
        road_traffic_density="Jam",
        weather_conditions=("Stormy", "Sandstorms"),
    )


def city_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue and rank trends per city."""
    return normalize_numeric_types(
        cities.city_monthly_trend(
            read_orders(spark, data_dir), read_cities(spark, data_dir)
        )
    )


def city_daily_rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling seven-day KPIs per city and day."""
    return normalize_numeric_types(
        cities.city_daily_rolling_kpis(read_orders(spark, data_dir))
    )


def region_city_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs rolled up by region, city and month, including the grand total."""
    rollup = cities.region_city_month_rollup(
        read_orders(spark, data_dir), read_cities(spark, data_dir)
    )
    return normalize_numeric_types(rollup)


def sales_mix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by order type and payment type, with subtotals."""
    return normalize_numeric_types(
        sales.sales_mix(read_orders(spark, data_dir), ["type_of_order", "payment_type"])
    )


def lost_revenue_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lost revenue by cancellation reason, month and region."""
    return normalize_numeric_types(
        sales.lost_revenue_by_reason(
            read_orders(spark, data_dir), read_cities(spark, data_dir)
        )
    )


def top_partners_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 partners by deliveries in each city."""
    return normalize_numeric_types(
        partners.top_partners_per_city(read_orders(spark, data_dir))
    )


def partner_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all partners by revenue, with the cumulative percentage of total revenue."""
    return normalize_numeric_types(
        partners.partner_revenue_pareto(read_orders(spark, data_dir))
    )


def partner_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partner retention by monthly cohort."""
    return normalize_numeric_types(
        partners.partner_retention(read_orders(spark, data_dir))
    )


def sample_partners_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic audit sample of 50 partners with their totals."""
    return normalize_numeric_types(
        partners.sample_partners(read_orders(spark, data_dir))
    )


def approx_busiest_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partners with approximately 2% or more of a city's deliveries."""
    return partners.heavy_hitter_partners(read_orders(spark, data_dir))


def staffing_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand and active partners per city, weekday and hour."""
    return normalize_numeric_types(
        capacity.staffing_by_weekday_hour(read_orders(spark, data_dir))
    )


def festival_capacity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare partner capacity with demand per city and festival day."""
    calendar = read_table(spark, data_dir, "festival_calendar")
    return normalize_numeric_types(
        capacity.festival_capacity_gap(read_orders(spark, data_dir), calendar)
    )


def peak_deliveries_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent deliveries per city and day."""
    return capacity.peak_deliveries_in_flight(read_orders(spark, data_dir))


def overlapping_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's actual overlap with other deliveries by the same partner."""
    return normalize_numeric_types(
        capacity.overlapping_deliveries(read_orders(spark, data_dir))
    )


def delivery_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery time percentiles by city and traffic level."""
    return normalize_numeric_types(
        delivery_times.delivery_time_percentiles(read_orders(spark, data_dir))
    )


def approx_delivery_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly delivery time percentiles per city and across all cities."""
    return normalize_numeric_types(
        delivery_times.monthly_delivery_time_quantiles(read_orders(spark, data_dir))
    )


def on_time_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of deliveries completed within 45 minutes per city and distance bucket."""
    return normalize_numeric_types(
        delivery_times.on_time_by_distance(read_orders(spark, data_dir))
    )


def delivery_time_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean delivery time by traffic level and concurrent delivery count, excluding outliers."""
    return normalize_numeric_types(
        delivery_times.trimmed_delivery_times(read_orders(spark, data_dir))
    )
