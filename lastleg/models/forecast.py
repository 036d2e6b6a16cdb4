"""Forecast daily demand per city several weeks ahead.

City-level daily counts are too noisy to estimate weekly seasonality or trend, so the forecast is top-down. The network
total is modelled as weekday level * trend * festival uplift, then allocated to cities by their recent share of orders.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, weekday

from lastleg.operators.joins import with_festival_flag
from lastleg.operators.staging import checkpoint_measured
from lastleg.operators.totals import totals

# The full history is used, with weights that decay exponentially going back from the last observed day.
_LEVEL_HALF_LIFE_DAYS = 91
_SHARE_HALF_LIFE_DAYS = 56

# Ridge penalty that shrinks the trend for short histories. It is added to the dates' weighted sum of squares,
# which reaches this value after six weeks.
_TREND_DAMPING = 6_000


def forecast_city_orders(
    orders: DataFrame, calendar: DataFrame, start: date, days: int = 28
) -> DataFrame:
    """Forecast ``days`` days from ``start`` for each city with prior orders, training only on orders before ``start``.

    ``actual_orders`` is the number of orders already in the input for that city and day.
    """
    daily, metrics = checkpoint_measured(
        totals(
            orders.filter(f"order_date < date '{start}' + {days}"), "city", "order_date"
        ).selectExpr(
            "city",
            f"datediff(order_date, date '{start}') as day",
            "total_orders as orders",
        ),
        last_day="coalesce(max(if(day < 0, day, null)), -1)",
    )
    history = daily.filter("day < 0")
    last_day = metrics["last_day"]
    weighted = history.groupBy("city").agg(
        F.sum(col("orders") * _decay_weight(last_day, _SHARE_HALF_LIFE_DAYS)).alias(
            "orders"
        )
    )
    shares = weighted.select(
        "city", (col("orders") / _global_aggregate("sum(orders)")).alias("share")
    )
    return (
        shares.selectExpr("*", f"explode(sequence(0, {days - 1})) as day")
        .join(_network_forecast(history, calendar, start, days, last_day), "day")
        .join(daily, ["city", "day"], "left")
        .selectExpr(
            "city",
            "order_date",
            "coalesce(orders, 0) as actual_orders",
            "share * network_orders as forecast_orders",
        )
    )


def _network_forecast(
    history: DataFrame, calendar: DataFrame, start: date, days: int, last_day: int
) -> DataFrame:
    """Forecast total daily orders across all cities.

    The window functions run over one row per day of the history and the horizon. ``orders`` is null in the horizon.
    """
    observed = history.groupBy("day").agg(expr("sum(orders) as orders"))
    observed = observed.withColumns(
        {
            "weight": _decay_weight(last_day, _LEVEL_HALF_LIFE_DAYS),
            "step": col("day") - last_day,
        }
    )
    # The trend resumes from the last observed day; it is not extrapolated across any gap before the start date.
    horizon = history.sparkSession.sql(
        f"select explode(sequence(0, {days - 1})) as day"
    ).selectExpr("*", "day + 1 as step")
    timeline = observed.unionByName(horizon, allowMissingColumns=True)
    timeline = timeline.selectExpr("*", f"date '{start}' + day as order_date")
    baseline = _with_baseline_orders(with_festival_flag(timeline, calendar))
    uplift = try_divide(
        _weighted_mean("if(is_festival, orders, null)"),
        _weighted_mean("if(is_festival, usual, null)"),
    )
    return (
        baseline.withColumn("uplift", uplift)
        .filter("day >= 0")
        .selectExpr(
            "day",
            "order_date",
            "usual * if(is_festival, coalesce(uplift, 1), 1) as network_orders",
        )
    )


def _with_baseline_orders(timeline: DataFrame) -> DataFrame:
    """Add ``usual``, the baseline order count without festival uplift: the weekday level times a linear trend."""
    weekday_window = Window.orderBy(weekday("order_date")).rangeBetween(
        Window.currentRow, Window.currentRow
    )
    level = coalesce(
        _weighted_mean("ordinary", weekday_window), _weighted_mean("orders"), lit(0)
    )
    sum_of_squares = _global_aggregate(
        "sum(if(relative is null, 0, weight * centred * centred))"
    )
    slope = _global_aggregate("sum(weight * centred * relative)") / (
        sum_of_squares + _TREND_DAMPING
    )
    return (
        timeline.withColumn("ordinary", expr("if(is_festival, null, orders)"))
        .withColumn("level", level)
        .withColumn("relative", try_divide("ordinary", "level"))
        .withColumn(
            "centred", col("step") - _weighted_mean("if(relative is null, null, step)")
        )
        .withColumn("growth", slope * col("centred"))
        .withColumn("usual", expr("level * greatest(1 + coalesce(growth, 0), 0)"))
    )


def _decay_weight(last_day: int, half_life: int) -> Column:
    return F.pow(lit(2.0), (col("day") - last_day) / half_life)


def _weighted_mean(value_expr: str, window: WindowSpec | None = None) -> Column:
    """Return the weighted mean of ``value_expr`` over the observed days, ignoring nulls."""
    window = window or Window.partitionBy()
    total_weight = expr(f"sum(if({value_expr} is null, null, weight))").over(window)
    return try_divide(expr(f"sum(weight * {value_expr})").over(window), total_weight)


def _global_aggregate(agg_expr: str) -> Column:
    return expr(agg_expr).over(Window.partitionBy())
