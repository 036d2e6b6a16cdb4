"""Spike detection, change decomposition and mix adjustment for cancellation rate and revenue trends."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dense_rank, expr, lag, unix_date

from lastleg.functions.measures import cancellation_rate
from lastleg.functions.numbers import percent, decimal_product, ratio
from lastleg.operators.totals import segment_totals, totals
from lastleg.reports.root_cause import SEGMENT_DIMENSIONS

MIX_DIMENSIONS = ("road_traffic_density", "weather_conditions", "festival")


def flag_spike_days(
    orders: DataFrame, baseline_days: int = 28, min_orders: int = 20, factor: float = 2
) -> DataFrame:
    """Return daily cancellation rates per city, flagging those at least ``factor`` times the trailing baseline."""
    baseline_window = (
        Window.partitionBy("city")
        .orderBy(unix_date("order_date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline_cols = {
        "baseline_orders": F.sum("total_orders").over(baseline_window),
        "baseline_cancelled": F.sum("cancelled_orders").over(baseline_window),
    }
    daily_totals = (
        totals(orders, "city", "order_date")
        .withColumns(baseline_cols)
        .fillna(0, list(baseline_cols))
    )
    observed = decimal_product("cancelled_orders", "baseline_orders")
    expected = decimal_product("baseline_cancelled", "total_orders")
    has_min_volume = (
        f"least(total_orders, baseline_orders) >= {min_orders} and cancelled_orders > 0"
    )
    return daily_totals.select(
        "city",
        "order_date",
        "total_orders",
        cancellation_rate(),
        "baseline_orders",
        percent("baseline_cancelled", "baseline_orders", 2).alias("baseline_rate_pct"),
        expr(f"{has_min_volume} and {observed} >= {factor} * {expected} as is_spike"),
    )


def decompose_rate_change(
    orders: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Decompose the monthly change in cancellation rate into mix (between-segment) and rate (within-segment) effects.

    For each month and dimension, the effects sum to the percentage-point change from the previous month with orders.
    A segment that is missing from either month has only a mix effect.
    """
    dimension_window = Window.partitionBy("dimension")
    current_month_window = dimension_window.orderBy("month_number").rangeBetween(0, 0)
    next_month_window = dimension_window.orderBy("month_number").rangeBetween(1, 1)
    monthly_segments = (
        segment_totals(orders, dimensions, by=["month"])
        .withColumn(
            "month_number", dense_rank().over(dimension_window.orderBy("month"))
        )
        .withColumns(
            {
                "share": col("total_orders")
                / F.sum("total_orders").over(current_month_window),
                "rate": cancellation_rate(rounded=False),
                "next_month": F.min("month").over(next_month_window),
            }
        )
    )
    # Emit each row as current values for its month and previous values for the next, avoiding a second scan.
    stacked = monthly_segments.selectExpr(
        "dimension",
        "segment_value",
        """stack(2,
            if(month_number > 1, month, null), share, rate, 0D, null,
            next_month, 0D, null, share, rate
        ) as (month, share, rate, past_share, past_rate)""",
    )
    return (
        stacked.where("month is not null")
        .groupBy("month", "dimension", "segment_value")
        .agg(
            expr(
                "(max(share) - max(past_share)) * coalesce(max(past_rate), max(rate)) as mix_effect_pts"
            ),
            expr(
                "coalesce(max(share) * (max(rate) - max(past_rate)), 0) as rate_effect_pts"
            ),
        )
    )


def revenue_change_split(orders: DataFrame) -> DataFrame:
    """Decompose each city's monthly revenue change into volume, fulfilment rate and order value effects.

    Revenue is the product of these three factors. Starting from the city's previous month with orders, each factor
    is replaced by its current value in the order listed, so the effects sum to the total change.
    """
    city_window = Window.partitionBy("city").orderBy("month")
    lag_cols = {
        f"past_{name}": lag(name).over(city_window)
        for name in ("total_orders", "delivered_orders", "revenue_inr")
    }
    after_volume = ratio("past_revenue_inr * total_orders", "past_total_orders", 2)
    # If the previous month had no deliveries, its average order value is undefined, so fall back to this month's.
    after_share = coalesce(
        ratio("past_revenue_inr * delivered_orders", "past_delivered_orders", 2),
        "revenue_inr",
    )
    return (
        totals(orders, "city", "month")
        .withColumns(lag_cols)
        .where("past_total_orders is not null")
        .withColumns({"after_volume": after_volume, "after_share": after_share})
        .selectExpr(
            "city",
            "month",
            "revenue_inr - past_revenue_inr as revenue_change_inr",
            "after_volume - past_revenue_inr as volume_effect_inr",
            "after_share - after_volume as fulfilment_effect_inr",
            "revenue_inr - after_share as order_value_effect_inr",
        )
    )


def mix_adjusted_rate(
    orders: DataFrame, dimensions: Sequence[str] = MIX_DIMENSIONS, iterations: int = 20
) -> DataFrame:
    """Return monthly cancellation rates reweighted to the overall marginal distributions of ``dimensions``.

    Uses iterative proportional fitting (raking). Orders with the same conditions get the same weight, so each month
    is fitted on one row per combination of conditions, regardless of its order volume.
    """

    def marginal_share(dimension: str) -> Column:
        same_value_window = Window.orderBy(dimension).rangeBetween(
            Window.currentRow, Window.currentRow
        )
        return F.sum("total_orders").over(same_value_window) / F.sum(
            "total_orders"
        ).over(Window.partitionBy())

    monthly_counts = (
        totals(orders, "month", *dimensions)
        .selectExpr("month", *dimensions, "total_orders", "cancelled_orders")
        .withColumns(
            {
                f"target_{dimension}": marginal_share(dimension)
                for dimension in dimensions
            }
        )
    )

    def fit_month(pdf):
        counts = pdf["total_orders"].to_numpy()
        cancelled = pdf["cancelled_orders"].to_numpy()
        marginals = [
            (
                pdf[dimension].factorize(use_na_sentinel=False)[0],
                pdf[f"target_{dimension}"].to_numpy(),
            )
            for dimension in dimensions
        ]
        weights = counts.astype(float)
        for _ in range(iterations):
            for segment_codes, target_share in marginals:
                weights *= (
                    target_share
                    * weights.sum()
                    / np.bincount(segment_codes, weights)[segment_codes]
                )
        return pdf[["month"]][:1].assign(
            total_orders=counts.sum(),
            raw_rate_pct=100 * cancelled.sum() / counts.sum(),
            adjusted_rate_pct=100 * np.average(cancelled / counts, weights=weights),
        )

    schema = "month string, total_orders bigint, raw_rate_pct double, adjusted_rate_pct double"
    return monthly_counts.groupBy("month").applyInPandas(fit_month, schema)
