"""Alerts on a city's cancellation rate over sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from lastleg.functions.measures import cancellation_rate
from lastleg.functions.times import month_key
from lastleg.operators.staging import checkpoint_measured
from lastleg.operators.totals import totals
from lastleg.sources.stored import MicroBatch
from lastleg.streaming.repeats import deduplicate_order_stream
from lastleg.streaming.sinks import result_table, start

_WINDOW_KEYS = ("city", "window_start", "month")


def watch_cancellations(
    feed: DataFrame,
    location: str,
    hours: int = 3,
    min_orders: int = 20,
    alert_threshold: float = 0.2,
    every: str | None = None,
) -> StreamingQuery:
    """Count each city's orders in event-time windows of ``hours`` that slide every hour, on the hour.

    A window is flagged if it has at least ``min_orders`` and the cancelled fraction reaches ``alert_threshold``.
    Each micro-batch updates the windows it affects, however old, and rewrites only their month partitions.
    Orders with invalid times are excluded.
    """
    is_alert = expr(
        f"total_orders >= {min_orders} and cancelled_orders >= {alert_threshold}BD * total_orders"
    )

    def upsert_windows(batch_df: DataFrame, batch: MicroBatch) -> None:
        windows_df, metrics = checkpoint_measured(
            _window_counts(batch_df, hours), months="collect_set(month)"
        )
        table = result_table(batch_df.sparkSession, location, partition_by="month")
        if table.has_batch(batch):
            return
        if table.exists():
            windows_df = totals(
                windows_df.unionByName(
                    table.read(metrics["months"]).select(windows_df.columns)
                ),
                *_WINDOW_KEYS,
            )
        updated_df = windows_df.select(
            "*", cancellation_rate(), is_alert.alias("is_alert")
        )
        table.replace(updated_df.hint("rebalance", "month"), metrics["months"], batch)

    return start(
        deduplicate_order_stream(feed, "city", "order_date", "order_time"),
        "alerts",
        location,
        upsert_windows,
        "update",
        every,
    )


def read_windows(spark: SparkSession, location: str) -> DataFrame:
    """Read all non-empty windows, whether or not they are flagged as alerts."""
    return result_table(spark, location).read().drop("month")


def _window_counts(orders_df: DataFrame, hours: int) -> DataFrame:
    hourly_df = totals(orders_df, "city", "order_date", "order_hour").filter(
        "order_hour is not null"
    )
    event_time = expr(
        "cast(order_date as timestamp_ntz) + order_hour * interval '1' hour"
    )
    windowed_df = (
        hourly_df.select("*", window(event_time, f"{hours} hours", "1 hour"))
        .selectExpr(
            "city", "window.start as window_start", "total_orders", "cancelled_orders"
        )
        .withColumn("month", month_key("date(window_start)"))
    )
    return totals(windowed_df, *_WINDOW_KEYS)
