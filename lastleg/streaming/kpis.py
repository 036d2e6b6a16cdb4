"""Streaming KPI reports. Each job republishes its ``result_table`` after every micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lastleg.operators.totals import totals
from lastleg.reports import kpi
from lastleg.sources.stored import MicroBatch
from lastleg.streaming.repeats import deduplicate_order_stream
from lastleg.streaming.sinks import MergeOnReadTable, result_table, start


def refresh_kpis(
    orders: DataFrame,
    location: str,
    keys: Sequence[str] = ("month", "city"),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the headline KPIs by ``keys`` from a stream without duplicate orders. State is one row per group."""

    def publish_batch(kpis_df: DataFrame, batch: MicroBatch) -> None:
        result_table(kpis_df.sparkSession, location).replace(
            kpis_df.hint("rebalance"), batch=batch
        )

    return start(
        kpi.kpis_by(orders, *keys), "kpis", location, publish_batch, "complete", every
    )


def refresh_monthly_trend(
    feed: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the monthly trend from ``feed``. A late order updates its own month and the next month's growth."""
    return _refresh_report(
        feed, location, "order_date", "month", kpi.monthly_trend, every
    )


def refresh_city_performance(
    feed: DataFrame, cities_df: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the city ranking from ``feed``. Cities not in the lookup are counted too, in case they are added."""
    return _refresh_report(
        feed,
        location,
        "city",
        "city",
        lambda totals_df: kpi.city_performance(totals_df, cities_df),
        every,
    )


def _refresh_report(
    feed: DataFrame,
    location: str,
    source_column: str,
    key: str,
    build_report: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    def publish_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        spark = batch_df.sparkSession
        totals_table = MergeOnReadTable(
            spark, f"{location}/totals", lambda df: totals(df, key)
        )
        totals_table.add(totals(batch_df, key), batch)
        result_table(spark, location).replace(
            build_report(totals_table.read()), batch=batch
        )

    return start(
        deduplicate_order_stream(feed, source_column),
        f"totals_by_{key}",
        location,
        publish_batch,
        "update",
        every,
    )
