"""Entry points that run each streaming job over all available input in a data directory and return its output."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.operators.shaping import normalize_numeric_types
from lastleg.schema import ORDER_COLUMNS
from lastleg.sources.inputs import read_cities, read_orders, read_table, stream_table
from lastleg.sources.warehouse import Warehouse
from lastleg.sources.workspace import new_scratch_folder
from lastleg.streaming import alerts, corrections, kpis, load, partners
from lastleg.streaming.sinks import result_table


def refresh_kpis_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs per month and city, refreshed as order files arrive."""
    location = new_scratch_folder(spark, "live-kpis")
    kpis.refresh_kpis(
        stream_table(spark, data_dir, "delivery_orders"), location
    ).awaitTermination()
    return normalize_numeric_types(result_table(spark, location).read())


def stream_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trend of the deduplicated feed, counting late-arriving orders in their order month."""
    location = new_scratch_folder(spark, "live-trend")
    kpis.refresh_monthly_trend(
        stream_table(spark, data_dir, "order_feed"), location
    ).awaitTermination()
    return normalize_numeric_types(result_table(spark, location).read())


def stream_city_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city performance ranking computed from the order feed."""
    location = new_scratch_folder(spark, "live-cities")
    feed = stream_table(spark, data_dir, "order_feed")
    kpis.refresh_city_performance(
        feed, read_cities(spark, data_dir), location
    ).awaitTermination()
    return normalize_numeric_types(result_table(spark, location).read())


def stream_cancellation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-hour windows per city, flagging those with a cancellation rate of at least 20%."""
    location = new_scratch_folder(spark, "live-alerts")
    alerts.watch_cancellations(
        stream_table(spark, data_dir, "order_feed"), location
    ).awaitTermination()
    return normalize_numeric_types(alerts.read_windows(spark, location))


def stream_partner_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's running scorecard, with leaderboard positions for the top partners."""
    location = new_scratch_folder(spark, "live-scorecards")
    partners.keep_scorecards(
        stream_table(spark, data_dir, "delivery_orders"), location
    ).awaitTermination()
    return normalize_numeric_types(partners.read_scorecards(spark, location))


def stream_partner_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partner work shifts derived from the order feed."""
    location = new_scratch_folder(spark, "live-shifts")
    partners.track_shifts(
        stream_table(spark, data_dir, "order_feed"), location
    ).awaitTermination()
    return normalize_numeric_types(partners.read_shifts(spark, location))


def stream_load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders accepted by a streaming load of the raw extract."""
    location = new_scratch_folder(spark, "live-warehouse")
    load.load_backlog(read_table(spark, data_dir, "order_extract"), location)
    return Warehouse(spark, location).orders.read().selectExpr("row_id", *ORDER_COLUMNS)


def stream_corrected_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation breakdown after applying the streamed change log."""
    location = new_scratch_folder(spark, "live-segments")
    changes = stream_table(spark, data_dir, "order_changes")
    corrections.stream_segment_corrections(
        read_orders(spark, data_dir), changes, location
    ).awaitTermination()
    return normalize_numeric_types(result_table(spark, location).read())
