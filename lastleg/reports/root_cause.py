"""Root cause analysis of cancellations and delays. Null keys form their own group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, rank

from lastleg.functions.measures import (
    STATED_REASON,
    avg_delivery_time,
    cancellation_rate,
)
from lastleg.functions.numbers import comparable_ratio, percent, ratio
from lastleg.operators.ranking import rank_descending, running_totals
from lastleg.operators.staging import checkpoint_measured
from lastleg.operators.totals import (
    filter_cancelled,
    filter_delivered,
    segment_totals,
    totals,
)

SEGMENT_DIMENSIONS = ("road_traffic_density", "weather_conditions", "festival", "city")
DELAY_GROUP_KEYS = ("road_traffic_density", "multiple_deliveries")


def cancellations_by(orders: DataFrame, *keys: str) -> DataFrame:
    """Return order count, cancellation count and cancellation rate grouped by ``keys``, highest rate first."""
    return _sort_by_cancellation_rate(_aggregate_cancellations(orders, keys), keys)


def cancellations_by_traffic(orders: DataFrame) -> DataFrame:
    """Return the cancellation rate by traffic level."""
    return cancellations_by(orders, "road_traffic_density")


def cancellations_by_weather(orders: DataFrame) -> DataFrame:
    """Return the cancellation rate by weather condition."""
    return cancellations_by(orders, "weather_conditions").drop("cancelled_orders")


def festival_effect(orders: DataFrame) -> DataFrame:
    """Return orders per active day and cancellation rate by festival flag. The day count for a null flag is 0."""
    day_count = expr("count_if(festival is not null) as days")
    return (
        totals(totals(orders, "festival", "order_date"), "festival", extra=[day_count])
        .select(
            "festival",
            "total_orders",
            ratio("total_orders", "days", 1).alias("avg_orders_per_day"),
            cancellation_rate(),
        )
        .orderBy("festival")
    )


def traffic_weather_hotspots(
    orders: DataFrame, min_orders: int = 20, top_n: int = 15
) -> DataFrame:
    """Return the ``top_n`` traffic and weather pairs by cancellation rate among those with at least ``min_orders``."""
    keys = ("road_traffic_density", "weather_conditions")
    rates_df = (
        _aggregate_cancellations(orders, keys)
        .filter(f"total_orders >= {min_orders}")
        .drop("cancelled_orders")
    )
    return _sort_by_cancellation_rate(rates_df, keys).limit(top_n)


def city_rca(orders: DataFrame) -> DataFrame:
    """Return cancellation rate and mean delivery time per city, to identify cities that underperform on both."""
    return _sort_by_cancellation_rate(
        totals(orders, "city").select("city", cancellation_rate(), avg_delivery_time()),
        ["city"],
    )


def cancellations_by_segment(
    orders: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Return order count and cancellation rate for each value of each dimension in long format, using one scan."""
    return (
        segment_totals(orders, dimensions)
        .select("dimension", "segment_value", "total_orders", cancellation_rate())
        .orderBy("dimension", desc("cancellation_rate_pct"), "segment_value")
    )


def cancellation_pareto(orders: DataFrame) -> DataFrame:
    """Return each reason's percentage and cumulative percentage of cancellations. Ties share a cumulative value."""
    reasons, metrics = checkpoint_measured(
        _reason_counts(orders), total="coalesce(sum(occurrences), 0)"
    )
    total = str(metrics["total"])
    return (
        rank_descending(reasons, "occurrences", row_count=metrics["row_count"])
        .select(
            "cancellation_reason",
            "occurrences",
            percent("occurrences", total, 1).alias("pct_of_cancellations"),
            percent("cumulative", total, 1).alias("cumulative_pct"),
        )
        .orderBy(desc("occurrences"), "cancellation_reason")
    )


def cancellation_reasons(orders: DataFrame, rounded: bool = True) -> DataFrame:
    """Return non-null cancellation reasons with row numbers and row-by-row cumulative percentages.

    ``cumulative_pct`` sums the displayed percentages, so it reconciles with them but may not end at exactly 100.
    ``cumulative_exact_pct`` is computed from the counts.
    """
    non_null_reasons = _reason_counts(orders).filter("cancellation_reason is not null")
    reasons, metrics = checkpoint_measured(
        non_null_reasons, total="coalesce(sum(occurrences), 0)"
    )
    total = str(metrics["total"])
    decimal_places = 1 if rounded else None
    cumulative_df = running_totals(
        reasons.withColumn(
            "pct_of_cancellations", percent("occurrences", total, decimal_places)
        ),
        order=["-occurrences", "cancellation_reason"],
        sums={
            "position": "1",
            "cumulative_pct": "pct_of_cancellations",
            "reached": "occurrences",
        },
        row_count=metrics["row_count"],
    )
    return cumulative_df.select(
        "position",
        "cancellation_reason",
        "occurrences",
        "pct_of_cancellations",
        "cumulative_pct",
        percent("reached", total, decimal_places).alias("cumulative_exact_pct"),
    ).orderBy("position")


def delay_drivers(orders: DataFrame, rounded: bool = True) -> DataFrame:
    """Return mean delivery time per traffic level and concurrent delivery count, slowest first.

    ``delay_rank`` uses the exact mean and ``delay_rank_rounded`` uses the mean rounded to one decimal place.
    """
    return (
        totals(filter_delivered(orders), *DELAY_GROUP_KEYS)
        .select(
            *DELAY_GROUP_KEYS,
            "delivered_orders",
            avg_delivery_time(rounded),
            _delay_rank(comparable_ratio("delivery_minutes", "timed_orders")).alias(
                "delay_rank"
            ),
            _delay_rank(ratio("delivery_minutes", "timed_orders", 1)).alias(
                "delay_rank_rounded"
            ),
        )
        .orderBy("delay_rank", *DELAY_GROUP_KEYS)
    )


def _aggregate_cancellations(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    return totals(orders, *keys).select(
        *keys, "total_orders", "cancelled_orders", cancellation_rate()
    )


def _sort_by_cancellation_rate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.orderBy(desc("cancellation_rate_pct"), *keys)


def _delay_rank(mean_time: Column) -> Column:
    return rank().over(Window.orderBy(mean_time.desc()))


def _reason_counts(orders: DataFrame) -> DataFrame:
    cancelled_df = filter_cancelled(orders).withColumn(
        "cancellation_reason", expr(STATED_REASON)
    )
    return totals(cancelled_df, "cancellation_reason").selectExpr(
        "cancellation_reason", "cancelled_orders as occurrences"
    )
