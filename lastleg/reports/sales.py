"""Sales mix and lost revenue reports."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lastleg.functions.measures import (
    IS_CANCELLED,
    STATED_REASON,
    avg_order_value,
    cancellation_rate,
)
from lastleg.functions.numbers import percent
from lastleg.operators.joins import join_null_safe, with_region
from lastleg.operators.ranking import rank_descending
from lastleg.operators.staging import checkpoint_measured
from lastleg.operators.totals import filter_cancelled, totals, totals_by_level


def sales_mix(
    orders: DataFrame, keys: Sequence[str], measures: Mapping[str, Column] | None = None
) -> DataFrame:
    """Aggregate sales metrics over the cube of ``keys``, including all subtotals.

    ``level`` is ``all`` for the grand total, ``both`` when there are exactly two keys and both are grouped, and
    otherwise the grouping keys joined by ``+``. ``measures`` adds custom aggregates over order rows, such as
    ``{"longest_km": F.max("distance_km")}``.
    """
    measures = measures or {}
    grouping_sets = [
        subset for size in range(len(keys) + 1) for subset in combinations(keys, size)
    ]
    levels = {
        "both" if len(subset) == len(keys) == 2 else "+".join(subset) or "all": subset
        for subset in grouping_sets
    }
    base_columns = (
        "level",
        *keys,
        "total_orders",
        cancellation_rate(),
        "revenue_inr",
        avg_order_value(),
    )
    cube_df, metrics = checkpoint_measured(
        totals_by_level(
            orders, levels, [measure.alias(name) for name, measure in measures.items()]
        ).select(*base_columns, *measures),
        revenue="coalesce(sum(if(level = 'all', revenue_inr, 0)), 0)",
    )
    revenue_share = percent("revenue_inr", f"{metrics['revenue']}BD", 2).alias(
        "revenue_share_pct"
    )
    return cube_df.select(
        *cube_df.columns[: len(base_columns)], revenue_share, *measures
    )


def lost_revenue_by_reason(orders: DataFrame, cities: DataFrame) -> DataFrame:
    """Rank cancellation reasons by lost order value within each month and region."""
    group_keys = ["month", "region"]
    orders_with_reason = orders.withColumn(
        "cancellation_reason", expr(f"if({IS_CANCELLED}, {STATED_REASON}, null)")
    )
    city_totals = with_region(
        totals(orders_with_reason, "month", "city", "cancellation_reason"), cities
    )
    reason_totals, metrics = checkpoint_measured(
        totals(city_totals, *group_keys, "cancellation_reason").selectExpr(
            *group_keys,
            "cancellation_reason",
            "total_orders",
            "cancelled_orders",
            "lost_value_inr",
            "booked_inr",
        )
    )
    booked_totals = totals(reason_totals, *group_keys).selectExpr(
        *group_keys, "booked_inr as area_booked_inr"
    )
    ranked_losses = rank_descending(
        filter_cancelled(reason_totals),
        "lost_value_inr",
        group_keys,
        metrics["row_count"],
    )
    return join_null_safe(ranked_losses, booked_totals, group_keys).select(
        *group_keys,
        "cancellation_reason",
        "cancelled_orders",
        "lost_value_inr",
        percent("lost_value_inr", "area_booked_inr", 2).alias("lost_pct_of_booked"),
        expr("rank as loss_rank"),
    )
