"""Business KPIs: overall and by month, city, partner and hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, lag, rank

from lastleg.functions.measures import (
    avg_delivery_time,
    avg_order_value,
    avg_rating,
    cancellation_rate,
)
from lastleg.functions.numbers import percent
from lastleg.operators.totals import filter_delivered, totals


def kpis_by(orders: DataFrame, *keys: str, rounded: bool = True) -> DataFrame:
    """Return order counts, cancellation rate, revenue, mean order value and mean delivery time grouped by ``keys``."""
    return totals(orders, *keys).select(
        *keys,
        "total_orders",
        "delivered_orders",
        "cancelled_orders",
        cancellation_rate(rounded),
        "revenue_inr",
        avg_order_value(rounded),
        avg_delivery_time(rounded),
    )


def headline_kpis(orders: DataFrame, rounded: bool = True) -> DataFrame:
    """Return the :func:`kpis_by` metrics for the whole table as a single row, even if the input is empty."""
    return kpis_by(orders, rounded=rounded)


def monthly_trend(orders: DataFrame, rounded: bool = True) -> DataFrame:
    """Return monthly order counts, cancellation rate and revenue, with growth over the previous month with orders."""
    return (
        with_revenue_growth(totals(orders, "month"), "month", rounded=rounded)
        .select(
            "month",
            "total_orders",
            "cancelled_orders",
            "revenue_inr",
            cancellation_rate(rounded),
            "revenue_change_vs_prev_month",
            "revenue_growth_pct",
        )
        .orderBy("month")
    )


def city_performance(
    orders: DataFrame,
    cities: DataFrame,
    keep_unmatched: bool = False,
    rounded: bool = True,
) -> DataFrame:
    """Return order count, revenue, cancellation rate and revenue rank per city, sorted by descending revenue.

    Cities missing from the lookup table are dropped before ranking unless ``keep_unmatched`` is set.
    """
    city_totals = totals(orders, "city").join(
        cities, "city", "left" if keep_unmatched else "inner"
    )
    return (
        with_revenue_rank(city_totals)
        .select(
            "region",
            "city",
            "tier",
            "total_orders",
            "revenue_inr",
            cancellation_rate(rounded),
            "revenue_rank",
        )
        .orderBy("revenue_rank", "city")
    )


def partner_scorecards(orders: DataFrame, *within: str) -> DataFrame:
    """Return delivery count, mean rating, mean delivery time and revenue for each partner with a delivery.

    ``within`` lists additional grouping columns.
    """
    return totals(filter_delivered(orders), *within, "delivery_person_id").select(
        *within,
        "delivery_person_id",
        "delivered_orders",
        avg_rating(),
        avg_delivery_time(),
        expr("revenue_inr as revenue_handled_inr"),
    )


def top_partners_by_deliveries(
    scorecards: DataFrame, min_orders: int = 15, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` scorecards by deliveries among those with at least ``min_orders``. Lower ids win ties."""
    return (
        scorecards.filter(f"delivered_orders >= {min_orders}")
        .orderBy(desc("delivered_orders"), "delivery_person_id")
        .limit(top_n)
    )


def partner_leaderboard(
    orders: DataFrame, min_orders: int = 15, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` partners by delivery count."""
    return top_partners_by_deliveries(
        partner_scorecards(orders), min_orders, top_n
    ).selectExpr(
        "delivery_person_id",
        "avg_rating",
        "delivered_orders",
        "avg_delivery_time_min",
        "revenue_handled_inr",
    )


def peak_hour_volume(orders: DataFrame) -> DataFrame:
    """Return order count and cancellation rate per hour of day. Invalid order times are grouped under a null hour."""
    hourly_totals = totals(orders, "order_hour")
    return hourly_totals.select(
        "order_hour", "total_orders", cancellation_rate()
    ).orderBy("order_hour")


def status_profile(orders: DataFrame) -> DataFrame:
    """Return the count and percentage of orders per status, most frequent first."""
    return (
        totals(orders, "order_status")
        .selectExpr(
            "order_status",
            "total_orders as orders",
            "sum(total_orders) over () as all_orders",
        )
        .select(
            "order_status",
            "orders",
            percent("orders", "all_orders", 2).alias("share_pct"),
        )
        .orderBy(desc("orders"), "order_status")
    )


def with_revenue_growth(
    summary: DataFrame, period: str, within: Sequence[str] = (), rounded: bool = True
) -> DataFrame:
    """Add the absolute and percentage revenue change from the previous row to a summary with one row per period."""
    previous_revenue = lag("revenue_inr").over(
        Window.partitionBy(*within).orderBy(period)
    )
    change_sql = "revenue_inr - _previous"
    return (
        summary.withColumn("_previous", previous_revenue)
        .withColumns(
            {
                f"revenue_change_vs_prev_{period}": expr(change_sql),
                "revenue_growth_pct": percent(
                    change_sql, "_previous", 1 if rounded else None
                ),
            }
        )
        .drop("_previous")
    )


def with_revenue_rank(summary: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``revenue_rank`` to a summary with one row per city. Ties share a rank and leave a gap."""
    revenue_window = Window.partitionBy(*within).orderBy(desc("revenue_inr"))
    return summary.withColumn("revenue_rank", rank().over(revenue_window))
