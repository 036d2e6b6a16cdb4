"""Order demand versus delivery partner capacity, for shift planning and fleet sizing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastleg.functions.measures import cancellation_rate
from lastleg.functions.numbers import percent, ratio
from lastleg.functions.times import (
    is_clock_time,
    iso_weekday,
    to_local_timestamp,
    to_epoch_seconds,
)
from lastleg.operators.intervals import count_overlaps, daily_peak_concurrency
from lastleg.operators.joins import with_festival_flag
from lastleg.operators.totals import filter_delivered, totals

_ACTIVE_PARTNERS = "count(distinct delivery_person_id) as active_partners"


def staffing_by_weekday_hour(orders: DataFrame) -> DataFrame:
    """Aggregate orders, active partners and cancellations by city, weekday and hour, excluding invalid times."""
    hourly_totals = totals(
        orders, "city", "order_date", "order_hour", extra=[F.expr(_ACTIVE_PARTNERS)]
    )
    weekday_hour_totals = totals(
        hourly_totals.filter("order_hour is not null").withColumn(
            "weekday", iso_weekday()
        ),
        "city",
        "weekday",
        "order_hour",
        extra=[
            F.expr("count(*) as active_days"),
            F.expr("sum(active_partners) as partner_hours"),
        ],
    )
    return weekday_hour_totals.select(
        "city",
        "weekday",
        "order_hour",
        "total_orders",
        "active_days",
        "partner_hours",
        ratio("total_orders", "active_days", 1).alias("avg_orders_per_day"),
        ratio("total_orders", "partner_hours", 2).alias("orders_per_partner_hour"),
        cancellation_rate(),
    )


def festival_capacity_gap(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare each festival day with a baseline of non-festival days for the same city and weekday."""
    daily_totals = with_festival_flag(
        totals(orders, "city", "order_date", extra=[F.expr(_ACTIVE_PARTNERS)]), calendar
    )
    weekday_window = Window.partitionBy("city", iso_weekday())
    baseline_exprs = {
        "baseline_days": "1",
        "ordinary_orders": "total_orders",
        "ordinary_partners": "active_partners",
        "ordinary_cancelled": "cancelled_orders",
    }
    with_baseline = daily_totals.withColumns(
        {
            name: F.expr(f"sum(if(is_festival, 0, {expr}))").over(weekday_window)
            for name, expr in baseline_exprs.items()
        }
    )
    return with_baseline.filter("is_festival").select(
        "city",
        F.expr("order_date as festival_date"),
        "total_orders",
        "active_partners",
        cancellation_rate(),
        "baseline_days",
        ratio("ordinary_orders", "baseline_days", 1).alias("baseline_orders"),
        ratio("ordinary_partners", "baseline_days", 1).alias("baseline_partners"),
        percent("ordinary_cancelled", "ordinary_orders", 2).alias("baseline_rate_pct"),
    )


def trips(orders: DataFrame, *columns: str) -> DataFrame:
    """Convert delivered orders with a valid time and a positive duration to intervals, keeping ``columns``."""
    return (
        filter_delivered(orders)
        .filter(f"delivery_time_min > 0 and {is_clock_time('order_time')}")
        .withColumn("start_second", to_epoch_seconds())
        .selectExpr(
            *columns,
            "start_second",
            "start_second + bigint(delivery_time_min * 60) as end_second",
        )
    )


def peak_deliveries_in_flight(orders: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per city and day, and when it was first reached."""
    peaks = daily_peak_concurrency(trips(orders, "city"), "city").withColumn(
        "peak_at", to_local_timestamp("peak_second")
    )
    return peaks.selectExpr(
        "city",
        "day as order_date",
        "starts as trips",
        "peak as peak_in_flight",
        "peak_at",
    )


def overlapping_deliveries(orders: DataFrame) -> DataFrame:
    """Count each trip's overlaps with the same partner's other trips, and compare with the reported count."""
    partner_trips = trips(
        orders, "order_id", "delivery_person_id", "multiple_deliveries"
    )
    return count_overlaps(
        partner_trips, key="delivery_person_id", identifier="order_id"
    ).selectExpr(
        "order_id",
        "delivery_person_id",
        "multiple_deliveries",
        "overlap_count as overlapping_trips",
        "overlap_count > multiple_deliveries as under_reported",
    )
