"""Identify the conditions associated with cancellation.

Each search scans the orders once, aggregates them to counts per combination of dimension values, and uses those counts.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number

from lastleg.functions.measures import cancellation_rate
from lastleg.functions.numbers import comparable_ratio, decimal_product, ratio
from lastleg.functions.text import quote, to_sql_literals
from lastleg.operators.shaping import union_tables
from lastleg.operators.staging import checkpoint, checkpoint_measured
from lastleg.operators.totals import segment_totals, totals, totals_by_level

CONDITION_DIMENSIONS = (
    "city",
    "road_traffic_density",
    "weather_conditions",
    "festival",
    "multiple_deliveries",
    "type_of_vehicle",
)
ALL_DIMENSIONS = (
    *CONDITION_DIMENSIONS,
    "vehicle_condition",
    "type_of_order",
    "payment_type",
)

_COUNT_COLUMNS = ("total_orders", "cancelled_orders")


def driver_strength(
    orders: DataFrame, dimensions: Sequence[str] = ALL_DIMENSIONS, min_orders: int = 20
) -> DataFrame:
    """Return each dimension's Pearson chi-square and Cramer's V against cancellation, and its worst segment.

    Every dimension gets a row, even if it is entirely null. The statistics are null unless the dimension has at least
    two distinct values and both outcomes occur. Only values with at least ``min_orders`` orders can rank as worst.
    """
    dimension_window = Window.partitionBy("dimension")
    segments = (
        segment_totals(orders, dimensions)
        .filter("segment_value is not null")
        .withColumns(
            {
                "share": comparable_ratio("cancelled_orders", "total_orders"),
                "overall": F.sum("cancelled_orders").over(dimension_window)
                / F.sum("total_orders").over(dimension_window),
            }
        )
    )
    # Cancelled and non-cancelled counts deviate from their expected values by the same amount, so one term covers both.
    expected = "total_orders * overall"
    chi_square_term = (
        f"try_divide(pow(cancelled_orders - {expected}, 2), {expected} * (1 - overall))"
    )
    worst_sort_key = (
        "struct(-share, segment_value, 100 * cancelled_orders / total_orders as rate)"
    )
    dimensions_df = orders.sparkSession.sql(
        f"select explode(array({to_sql_literals(dimensions)})) as dimension"
    )
    return (
        dimensions_df.join(segments, "dimension", "left")
        .groupBy("dimension")
        .agg(
            expr("count(segment_value) as segments"),
            expr("sum(total_orders) as orders"),
            expr(f"if(count(*) > 1, sum({chi_square_term}), null) as chi_square"),
            expr(
                f"min({worst_sort_key}) filter (where total_orders >= {min_orders}) as worst"
            ),
        )
        .selectExpr(
            "dimension",
            "segments",
            "chi_square",
            "sqrt(chi_square / orders) as cramers_v",
            "worst.segment_value as worst_value",
            "worst.rate as worst_rate_pct",
        )
    )


def segment_search(
    orders: DataFrame,
    dimensions: Sequence[str] = CONDITION_DIMENSIONS,
    max_conditions: int = 3,
    min_orders: int = 20,
    min_lift: float = 2,
) -> DataFrame:
    """Find segments of up to ``max_conditions`` conditions that cancel at least ``min_lift`` times the overall rate.

    A dimension column is null when the segment does not filter on it.
    """
    counts, overall = checkpoint_measured(
        totals(orders, *dimensions).selectExpr(*dimensions, *_COUNT_COLUMNS),
        orders="coalesce(sum(total_orders), 0)",
        cancelled="coalesce(sum(cancelled_orders), 0)",
    )
    grouping_sets = [
        cols
        for size in range(1, max_conditions + 1)
        for cols in combinations(dimensions, size)
    ]
    non_null_count = " + ".join(
        f"int({dimension} is not null)" for dimension in dimensions
    )
    observed = decimal_product("cancelled_orders", str(overall["orders"]))
    expected = decimal_product("total_orders", str(overall["cancelled"]))
    return (
        totals_by_level(counts, {",".join(cols): cols for cols in grouping_sets})
        .filter(f"{non_null_count} = size(split(level, ','))")
        .filter(
            f"total_orders >= {min_orders} and cancelled_orders > 0 and {observed} >= {min_lift} * {expected}"
        )
        .select(
            *dimensions,
            *_COUNT_COLUMNS,
            cancellation_rate(),
            ratio(observed, expected, 2).alias("lift"),
        )
    )


def drill_down(
    orders: DataFrame,
    dimensions: Sequence[str] = CONDITION_DIMENSIONS,
    min_orders: int = 20,
) -> DataFrame:
    """Greedily drill down, one condition at a time, to each month's segment with the most excess cancellations.

    Excess cancellations are those above the count expected at the rate of the month's orders still in scope.
    Each iteration processes all months together; a month drops out once none of its segments has any excess.
    """
    string_casts = (f"string({dimension}) as {dimension}" for dimension in dimensions)
    counts = totals(orders, "month", *dimensions).selectExpr(
        "month", *string_casts, *_COUNT_COLUMNS
    )
    when_clauses = " ".join(
        f"when {quote(dimension)} then {dimension}" for dimension in dimensions
    )
    join_condition = expr(
        f"month = chosen_month and segment_value = case dimension {when_clauses} end"
    )

    step_results = []
    for step in range(1, len(dimensions) + 1):
        counts = checkpoint(counts)
        top_segments, metrics = checkpoint_measured(
            _top_excess_segments(counts, dimensions, min_orders)
        )
        step_results.append(
            top_segments.selectExpr(
                "month", f"{step}L as step", *top_segments.columns[1:]
            )
        )
        if not metrics["row_count"]:
            break
        segment_keys = top_segments.selectExpr(
            "month as chosen_month", "dimension", "segment_value"
        )
        counts = counts.join(segment_keys, join_condition, "left_semi")
    return union_tables(step_results)


def _top_excess_segments(
    counts: DataFrame, dimensions: Sequence[str], min_orders: int
) -> DataFrame:
    """Return the segment with the most excess cancellations in each month.

    A dimension that has already been filtered on has no excess, so it is never selected again.
    """
    month_window = Window.partitionBy("month")
    segments = segment_totals(counts, dimensions, by=["month"]).withColumns(
        {
            "all_orders": F.sum("total_orders").over(month_window),
            "all_cancelled": F.sum("cancelled_orders").over(month_window),
        }
    )
    # These sums count each order once per dimension, which does not affect their ratio. Scaling by ``all_orders``
    # keeps the excess an integer, so comparisons between segments are exact.
    scaled_excess = f"{decimal_product('cancelled_orders', 'all_orders')} - {decimal_product('total_orders', 'all_cancelled')}"
    return (
        segments.withColumn("scaled_excess", expr(scaled_excess))
        .filter(
            f"segment_value is not null and total_orders >= {min_orders} and scaled_excess > 0"
        )
        .withColumn(
            "place",
            row_number().over(
                month_window.orderBy(
                    desc("scaled_excess"), "dimension", "segment_value"
                )
            ),
        )
        .filter("place = 1")
        .selectExpr(
            "month",
            "dimension",
            "segment_value",
            *_COUNT_COLUMNS,
            "double(scaled_excess) / all_orders as excess_cancellations",
        )
    )
