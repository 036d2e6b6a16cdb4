"""Delivery partner reports. Partner cardinality grows with order volume."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lastleg.functions.draws import HashSampler
from lastleg.functions.numbers import percent, ratio
from lastleg.functions.times import month_key, period_start
from lastleg.operators.ranking import rank_descending
from lastleg.operators.staging import checkpoint_measured
from lastleg.operators.totals import filter_delivered, totals, totals_by_level
from lastleg.reports.kpi import partner_scorecards

SKETCH_LEVELS = {
    "city_month": ("city", "month"),
    "city": ("city",),
    "month": ("month",),
    "all": (),
}


def top_partners_per_city(
    orders: DataFrame, min_orders: int = 15, top_n: int = 10
) -> DataFrame:
    """Return each city's ``top_n`` partners by deliveries. Spark applies the limit per task before the window shuffle."""
    scorecards = partner_scorecards(orders, "city").filter(
        f"delivered_orders >= {min_orders}"
    )
    row_number_sql = "row_number() over (partition by city order by delivered_orders desc, delivery_person_id)"
    ranked_df = scorecards.selectExpr(
        "city", f"{row_number_sql} as position", *scorecards.columns[1:]
    )
    return ranked_df.filter(f"position <= {top_n}")


def partner_revenue_pareto(orders: DataFrame) -> DataFrame:
    """Rank all partners by revenue and add the cumulative percentage to show revenue concentration."""
    partners, metrics = checkpoint_measured(
        partner_scorecards(orders).selectExpr(
            "delivery_person_id", "delivered_orders", "revenue_handled_inr"
        ),
        revenue="coalesce(sum(revenue_handled_inr), 0)",
    )
    return (
        rank_descending(partners, "revenue_handled_inr", row_count=metrics["row_count"])
        .withColumn(
            "cumulative_pct", percent("cumulative", f"{metrics['revenue']}BD", 1)
        )
        .withColumnsRenamed(
            {"rank": "revenue_rank", "cumulative": "cumulative_revenue_inr"}
        )
    )


def partner_retention(orders: DataFrame) -> DataFrame:
    """Return monthly retention for partner cohorts, defined by each partner's first active month.

    Each cohort has a row for every month from its start to the last month in the table, with 0 for inactive months.
    """
    partner_months = totals(
        orders.withColumn("worked", period_start("month")),
        "delivery_person_id",
        "worked",
    )
    cohort_month = F.min("worked").over(Window.partitionBy("delivery_person_id"))
    active_count = expr("count(*) as active_partners")
    cohorts = totals(
        partner_months.withColumn("started", cohort_month),
        "started",
        "worked",
        extra=[active_count],
    )
    cohorts, metrics = checkpoint_measured(
        cohorts, last_month="coalesce(unix_date(max(worked)), 0)"
    )
    months_sql = f"sequence(started, date_from_unix_date({metrics['last_month']}), interval 1 month)"
    month_spine = cohorts.filter("worked = started").selectExpr(
        "started", f"explode({months_sql}) as worked", "active_partners as cohort_size"
    )
    return (
        month_spine.join(cohorts, ["started", "worked"], "left")
        .fillna({"active_partners": 0})
        .select(
            month_key("started").alias("cohort_month"),
            expr("int(months_between(worked, started)) as months_since_start"),
            "cohort_size",
            "active_partners",
            percent("active_partners", "cohort_size", 1).alias("retained_pct"),
            ratio("total_orders", "active_partners", 1).alias("orders_per_partner"),
        )
    )


def sample_partners(
    orders: DataFrame, sample_size: int = 50, seed: int = 42
) -> DataFrame:
    """Return totals for ``sample_size`` partners sampled uniformly without replacement."""
    return (
        totals(orders, "delivery_person_id")
        .selectExpr(
            "delivery_person_id", "total_orders", "cancelled_orders", "revenue_inr"
        )
        .orderBy(
            HashSampler("delivery_person_id", seed).uniform("sample"),
            "delivery_person_id",
        )
        .limit(sample_size)
    )


def heavy_hitter_partners(orders: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find partners with at least ``min_share`` of a city's deliveries, using a frequent-items sketch per city.

    There are no false negatives, and no false positives below half of ``min_share``. The count error is at most
    ``min_share / 10`` of the city's deliveries. Only the sketches are shuffled, regardless of partner cardinality.
    """
    # The sketch's error is at most 3.5 / map size of the row count, and its map size exceeds max_items_tracked.
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(35 / min_share)
    return (
        filter_delivered(orders)
        .groupBy("city")
        .agg(
            expr("count(*) as city_deliveries"),
            expr(
                f"approx_top_k(delivery_person_id, {top_k}, {max_items_tracked}) as frequent"
            ),
        )
        .selectExpr(
            "city",
            "city_deliveries",
            "inline(frequent) as (delivery_person_id, approx_deliveries)",
        )
        .filter(f"approx_deliveries >= {0.75 * min_share} * city_deliveries")
        .selectExpr(
            "city", "delivery_person_id", "city_deliveries", "approx_deliveries"
        )
    )


def daily_partner_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of partner ids (at most 16 kB) per city and day."""
    # 2^14 buckets give a standard error of 0.8 percent. Ids are hashed because the sketch ignores empty strings.
    sketch = expr("hll_sketch_agg(xxhash64(delivery_person_id), 14) as partner_sketch")
    return totals(orders, "city", "order_date", extra=[sketch]).selectExpr(
        "city", "order_date", "total_orders", "partner_sketch"
    )


def estimate_active_partners(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct partners per city and month, with rollups, by merging :func:`daily_partner_sketches`."""
    union_sql = "hll_union_agg(partner_sketch)"
    monthly_sketches = totals(
        daily_sketches, "city", "month", extra=[expr(f"{union_sql} as partner_sketch")]
    )
    estimate = expr(f"hll_sketch_estimate({union_sql}) as approx_partners")
    return totals_by_level(monthly_sketches, SKETCH_LEVELS, [estimate]).selectExpr(
        "level", "city", "month", "total_orders", "approx_partners"
    )
