"""Delivery time distribution reports: percentiles, on-time rates and trimmed means."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lastleg.functions.numbers import percent, ratio
from lastleg.functions.times import month_key, period_start
from lastleg.operators.histograms import filter_outliers, histogram, percentiles
from lastleg.operators.totals import filter_delivered
from lastleg.reports.root_cause import DELAY_GROUP_KEYS

_DELIVERY_TIME_COLUMN = "delivery_time_min"
_PERCENTILE_LEVELS = {"p50_min": 50, "p90_min": 90, "p99_min": 99}


def delivery_time_percentiles(orders: DataFrame) -> DataFrame:
    """Return the p50, p90, p99 and maximum delivery time per city and traffic level."""
    keys = ["city", "road_traffic_density"]
    histogram_df = histogram(filter_delivered(orders), keys, _DELIVERY_TIME_COLUMN)
    percentiles_df = percentiles(
        histogram_df,
        keys,
        _DELIVERY_TIME_COLUMN,
        {**_PERCENTILE_LEVELS, "max_min": 100},
    )
    return percentiles_df.withColumnRenamed("observations", "timed_orders")


def monthly_delivery_time_quantiles(orders: DataFrame) -> DataFrame:
    """Return the p50, p90 and p99 delivery time per month and city. A null city marks the rollup over all cities.

    The results are exact because they come from histograms, which merge like quantile sketches and are cheaper to build.
    """
    keys = ["month", "city"]
    city_histogram = histogram(
        filter_delivered(orders).withColumn("month", period_start("month")),
        keys,
        _DELIVERY_TIME_COLUMN,
    )
    rollup_histogram = city_histogram.groupingSets(
        [[*keys, _DELIVERY_TIME_COLUMN], ["month", _DELIVERY_TIME_COLUMN]],
        *keys,
        _DELIVERY_TIME_COLUMN,
    ).agg(expr("sum(frequency) as frequency"))
    return (
        percentiles(rollup_histogram, keys, _DELIVERY_TIME_COLUMN, _PERCENTILE_LEVELS)
        .withColumn("month", month_key("month"))
        .withColumnRenamed("observations", "timed_orders")
    )


def on_time_by_distance(
    orders: DataFrame, sla_minutes: int = 45, bucket_km: int = 2
) -> DataFrame:
    """Return the percentage of timed deliveries completed within ``sla_minutes`` per city and distance bucket.

    ``on_time_within_pct`` is cumulative over the current and all shorter buckets, which shows up to what distance
    a city meets the SLA.
    """
    bucket_counts = (
        filter_delivered(orders)
        .filter(f"{_DELIVERY_TIME_COLUMN} is not null and distance_km >= 0")
        .groupBy(
            "city", expr(f"int(distance_km) div {bucket_km} * {bucket_km} as from_km")
        )
        .agg(
            expr("count(*) as timed_orders"),
            expr(f"count_if({_DELIVERY_TIME_COLUMN} <= {sla_minutes}) as on_time"),
        )
    )
    distance_window = Window.partitionBy("city").orderBy("from_km")
    cumulative_columns = {
        "timed_within": F.sum("timed_orders").over(distance_window),
        "on_time_within": F.sum("on_time").over(distance_window),
    }
    return bucket_counts.withColumns(cumulative_columns).select(
        "city",
        "from_km",
        "timed_orders",
        percent("on_time", "timed_orders", 2).alias("on_time_pct"),
        percent("on_time_within", "timed_within", 2).alias("on_time_within_pct"),
    )


def trimmed_delivery_times(orders: DataFrame, deviations: int = 3) -> DataFrame:
    """Return the mean delivery time per ``DELAY_GROUP_KEYS`` group after iteratively removing outliers."""
    scaled_times = filter_delivered(orders).selectExpr(
        *DELAY_GROUP_KEYS, f"bigint({_DELIVERY_TIME_COLUMN} * 10) as tenths"
    )
    return filter_outliers(
        histogram(scaled_times, DELAY_GROUP_KEYS, "tenths"),
        DELAY_GROUP_KEYS,
        "tenths",
        deviations,
    ).select(
        *DELAY_GROUP_KEYS,
        expr("observations as timed_orders"),
        expr("kept as kept_orders"),
        expr("passes as rounds"),
        expr("kept_min * 0.1 as min_kept_min"),
        expr("kept_max * 0.1 as max_kept_min"),
        ratio("kept_sum", "kept * 10", 1).alias("trimmed_avg_min"),
    )
