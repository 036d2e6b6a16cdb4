"""Quality checks for the order feed, which contains exact duplicates and late-arriving records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, datediff, expr, inline, lit, struct

from lastleg.functions.measures import ORDER_REVENUE
from lastleg.functions.numbers import percent
from lastleg.functions.times import GRAINS, period_end, period_start
from lastleg.operators.keys import semi_join_by_key
from lastleg.schema import ORDER_COLUMNS


def reconcile(feed: DataFrame, orders: DataFrame) -> DataFrame:
    """Report whether each feed order is stored, which columns differ, and the revenue difference."""
    revenue_expr = f"coalesce({ORDER_REVENUE}, 0)"
    feed_orders = feed.selectExpr(*ORDER_COLUMNS).distinct()
    stored_orders = semi_join_by_key(
        orders, feed.select("order_id").distinct(), "order_id"
    ).selectExpr(
        *(f"{name} as stored_{name}" for name in ORDER_COLUMNS),
        f"{revenue_expr} as stored_revenue",
    )
    mismatch_exprs = ", ".join(
        f"if({name} <=> stored_{name}, null, '{name}')" for name in ORDER_COLUMNS
    )
    return (
        feed_orders.join(stored_orders, expr("order_id = stored_order_id"), "left")
        .selectExpr(
            "order_id",
            f"if(stored_order_id is null, null, concat_ws(',', {mismatch_exprs})) as differing",
            f"{revenue_expr} - coalesce(stored_revenue, 0) as revenue_gap_inr",
        )
        .selectExpr(
            "order_id",
            "case when differing is null then 'not_stored' when differing = '' then 'same' else 'different' end"
            " as outcome",
            "nullif(differing, '') as differing_columns",
            "revenue_gap_inr",
        )
    )


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Return the orders and revenue recorded after each week or month closed, and the maximum lateness in days."""
    orders = feed.selectExpr(
        "order_id",
        "order_date",
        "date(recorded_at) as recorded_on",
        f"{ORDER_REVENUE} as revenue",
    ).distinct()
    daily_totals = orders.groupBy("order_date", "recorded_on").agg(
        expr("count(*) as orders"), expr("sum(revenue) as revenue")
    )
    period_structs = [
        struct(
            lit(grain).alias("grain"),
            period_start(grain).alias("period_start"),
            datediff("recorded_on", period_end(grain)).alias("days_late"),
        )
        for grain in GRAINS
    ]
    return (
        daily_totals.select("orders", "revenue", inline(array(*period_structs)))
        .groupBy("grain", "period_start")
        .agg(
            expr("sum(orders) as total_orders"),
            expr("sum(if(days_late > 0, orders, 0)) as late_orders"),
            percent("sum(if(days_late > 0, orders, 0))", "sum(orders)", 2).alias(
                "late_pct"
            ),
            expr(
                "coalesce(sum(if(days_late > 0, revenue, null)), 0) as late_revenue_inr"
            ),
            expr("greatest(max(days_late), 0) as settled_after_days"),
        )
    )
