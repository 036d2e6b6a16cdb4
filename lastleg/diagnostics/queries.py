"""Built-in diagnostic queries that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.diagnostics import attribution, segments, trends
from lastleg.operators.shaping import normalize_numeric_types
from lastleg.sources.inputs import read_orders


def cancellation_driver_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each order attribute's association with cancellation and find its worst-performing value."""
    return segments.driver_strength(read_orders(spark, data_dir))


def cancellation_segment_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments of up to three conditions with at least twice the overall cancellation rate."""
    return normalize_numeric_types(
        segments.segment_search(read_orders(spark, data_dir))
    )


def cancellation_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down to the segment with the most excess cancellations in each month."""
    return segments.drill_down(read_orders(spark, data_dir))


def city_gap_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each city's gap to the network to traffic, weather, festivals and load."""
    return attribution.city_gap_attribution(read_orders(spark, data_dir))


def cancellation_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a city's cancellation rate is at least twice its trailing four-week baseline."""
    return normalize_numeric_types(trends.flag_spike_days(read_orders(spark, data_dir)))


def cancellation_rate_change_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the monthly change in cancellation rate into mix and rate effects per segment."""
    return trends.decompose_rate_change(read_orders(spark, data_dir))


def revenue_change_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each city's monthly revenue change into volume, fulfilment rate and order value effects."""
    return normalize_numeric_types(
        trends.revenue_change_split(read_orders(spark, data_dir))
    )


def mix_adjusted_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cancellation rates, controlling for traffic, weather and festivals."""
    return trends.mix_adjusted_rate(read_orders(spark, data_dir))
