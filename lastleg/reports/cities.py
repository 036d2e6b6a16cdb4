"""City trends over time, and rollups to the region and network levels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, lag, lead, least, unix_date

from lastleg.functions.measures import avg_delivery_time, cancellation_rate
from lastleg.functions.numbers import percent
from lastleg.operators.joins import with_region
from lastleg.operators.totals import totals, totals_by_level
from lastleg.reports.kpi import with_revenue_growth, with_revenue_rank

ROLLUP_LEVELS = {
    "all": (),
    "region": ("region",),
    "city": ("region", "city"),
    "month": ("region", "city", "month"),
}


def city_monthly_trend(orders: DataFrame, cities: DataFrame) -> DataFrame:
    """Return monthly revenue, growth and rank for each city in the lookup, versus its previous month with orders."""
    ranked = with_revenue_rank(
        totals(orders, "city", "month").join(cities, "city"), within=["month"]
    )
    previous_rank = lag("revenue_rank").over(
        Window.partitionBy("city").orderBy("month")
    )
    return with_revenue_growth(ranked, "month", within=["city"]).select(
        "city",
        "month",
        "region",
        "total_orders",
        cancellation_rate(),
        "revenue_inr",
        "revenue_rank",
        "revenue_growth_pct",
        (previous_rank - col("revenue_rank")).alias("rank_change"),
    )


def region_city_month_rollup(orders: DataFrame, cities: DataFrame) -> DataFrame:
    """Roll up KPIs and exact distinct partner counts at the network, region, city and city-month levels.

    Orders are pre-aggregated by partner and month, so the four levels expand those rows rather than the raw orders.
    """
    partner_months = with_region(
        totals(orders, "city", "month", "delivery_person_id"), cities
    )
    partner_count = expr("count(distinct delivery_person_id) as active_partners")
    return totals_by_level(partner_months, ROLLUP_LEVELS, extra=[partner_count]).select(
        "level",
        "region",
        "city",
        "month",
        "total_orders",
        "active_partners",
        cancellation_rate(),
        "revenue_inr",
        avg_delivery_time(),
    )


def city_daily_rolling_kpis(orders: DataFrame) -> DataFrame:
    """Return daily orders per city with rolling 7-day volume, revenue, cancellation rate and distinct partners."""
    cumulative_window = Window.partitionBy("city").orderBy(unix_date("order_date"))
    rolling_window = cumulative_window.rangeBetween(-6, Window.currentRow)
    rolling_totals = _daily_totals_with_partner_deltas(
        orders, active_days=7
    ).withColumns(
        {
            "orders_7d": F.sum("total_orders").over(rolling_window),
            "revenue_7d_inr": F.sum("revenue_inr").over(rolling_window),
            "cancelled_7d": F.sum("cancelled_orders").over(rolling_window),
            "active_partners_7d": F.sum("partner_change").over(cumulative_window),
        }
    )
    return rolling_totals.filter("total_orders > 0").select(
        "city",
        "order_date",
        "total_orders",
        "orders_7d",
        "revenue_7d_inr",
        percent("cancelled_7d", "orders_7d", 2).alias("cancellation_rate_7d_pct"),
        "active_partners_7d",
    )


def _daily_totals_with_partner_deltas(orders: DataFrame, active_days: int) -> DataFrame:
    """Return daily totals per city with ``partner_change``, whose running sum is the active partner count.

    Distinct counts are not additive across days, but interval start/end deltas are. Each day a partner works opens
    an interval that ends after ``active_days`` or on their next working day, whichever comes first. Dates with only
    end events appear in the output but have no orders.
    """
    partner_window = Window.partitionBy("city", "delivery_person_id").orderBy(
        "order_date"
    )
    interval_end = least(
        lead("order_date").over(partner_window), date_add("order_date", active_days)
    )
    partner_days = totals(
        orders, "city", "delivery_person_id", "order_date"
    ).withColumn("gone_on", interval_end)
    active_intervals = totals(
        partner_days,
        "city",
        "order_date",
        "gone_on",
        extra=[expr("count(*) as partners")],
    )
    interval_events = active_intervals.selectExpr(
        "city",
        """stack(2,
            order_date, partners, total_orders, cancelled_orders, revenue_inr,
            gone_on, -partners, null, null, null
        ) as (order_date, partner_change, total_orders, cancelled_orders, revenue_inr)""",
    )
    net_change = expr("sum(partner_change) as partner_change")
    return totals(interval_events, "city", "order_date", extra=[net_change])
