"""Shared definitions of the business measures.

Counts and sums are additive: they are computed from order rows and can be rolled up to any coarser grain, across
files or across micro-batches. Rates and averages are derived from them in the final step and rounded only then.
"""

from typing import NamedTuple

from pyspark.sql import Column

from lastleg.functions.numbers import percent, ratio

IS_DELIVERED = "order_status = 'Delivered'"
IS_CANCELLED = "order_status = 'Cancelled'"
STATED_REASON = "nullif(cancellation_reason, '')"
ORDER_REVENUE = f"if({IS_DELIVERED}, order_value_inr, null)"

# Order columns required to compute the measures.
MEASURED_COLUMNS = (
    "order_status",
    "order_value_inr",
    "delivery_time_min",
    "delivery_person_rating",
)


class AdditiveMeasure(NamedTuple):
    """A SQL aggregate over order rows and the data type of its result."""

    aggregate: str
    sql_type: str


# Summing precision-8 decimals yields precision 18, the maximum that Spark still aggregates as unscaled longs.
_DELIVERY_MINUTES = f"if({IS_DELIVERED}, cast(delivery_time_min as decimal(8,1)), null)"
_RATING = f"if({IS_DELIVERED}, cast(delivery_person_rating as decimal(8,1)), null)"

ADDITIVE_MEASURES = {
    "total_orders": AdditiveMeasure("count(*)", "bigint"),
    "delivered_orders": AdditiveMeasure(f"count_if({IS_DELIVERED})", "bigint"),
    "cancelled_orders": AdditiveMeasure(f"count_if({IS_CANCELLED})", "bigint"),
    "booked_inr": AdditiveMeasure("sum(order_value_inr)", "decimal(18,2)"),
    "revenue_inr": AdditiveMeasure(f"sum({ORDER_REVENUE})", "decimal(18,2)"),
    "lost_value_inr": AdditiveMeasure(
        f"sum(if({IS_CANCELLED}, order_value_inr, null))", "decimal(18,2)"
    ),
    "timed_orders": AdditiveMeasure(f"count({_DELIVERY_MINUTES})", "bigint"),
    "delivery_minutes": AdditiveMeasure(f"sum({_DELIVERY_MINUTES})", "decimal(18,1)"),
    "rated_orders": AdditiveMeasure(f"count({_RATING})", "bigint"),
    "rating_points": AdditiveMeasure(f"sum({_RATING})", "decimal(18,1)"),
}


def cancellation_rate(rounded: bool = True) -> Column:
    """Return the percentage of orders that were cancelled."""
    return percent("cancelled_orders", "total_orders", 2 if rounded else None).alias(
        "cancellation_rate_pct"
    )


def avg_order_value(rounded: bool = True) -> Column:
    """Return the average value of delivered orders."""
    return ratio("revenue_inr", "delivered_orders", 2 if rounded else None).alias(
        "avg_order_value_inr"
    )


def avg_delivery_time(rounded: bool = True) -> Column:
    """Return the average delivery time of delivered orders in minutes, ignoring nulls."""
    return ratio("delivery_minutes", "timed_orders", 1 if rounded else None).alias(
        "avg_delivery_time_min"
    )


def avg_rating() -> Column:
    """Return the average partner rating of delivered orders, ignoring nulls."""
    return ratio("rating_points", "rated_orders", 2).alias("avg_rating")
