"""Scheduled weekly and monthly headline KPI reports."""

from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lastleg.functions.text import to_sql_literals
from lastleg.functions.times import validate_grain, period_start
from lastleg.reports.detail import filter_by_date_range
from lastleg.reports.kpi import kpis_by, with_revenue_growth
from lastleg.sources.stored import StoredTable


class PeriodReports:
    """Reports at ``week`` or ``month`` grain. Each period is a partition that can be overwritten independently."""

    def __init__(self, spark: SparkSession, location: str, grain: str):
        validate_grain(grain)
        self._grain = grain
        self._table = StoredTable(
            spark, f"{location}/{grain}", partition_by="period_start"
        )

    def publish(
        self,
        orders: DataFrame,
        start_date: date | None = None,
        end_date: date | None = None,
        rerun: bool = False,
    ) -> list[str]:
        """Publish non-empty periods that overlap ``start_date`` to ``end_date`` inclusive; return their start dates.

        Already published periods are skipped, so a call backfills missed or interrupted runs. With ``rerun`` they
        are overwritten instead, which picks up late-arriving orders. The last non-empty period before the range is
        also published if missing, because it is the baseline for growth.
        """
        start_date, end_date = start_date and self._start(
            start_date
        ), end_date and self._end(end_date)
        published = self._table.partitions()
        in_range = {
            start
            for start in published
            if str(start_date or date.min) <= start <= str(end_date or date.max)
        }
        retained = published - in_range if rerun else published

        pending_df = filter_by_date_range(
            orders,
            start_date and self._previous_start(orders, start_date, published),
            end_date,
        )
        pending_df = pending_df.withColumn("period_start", period_start(self._grain))
        if retained:
            pending_df = pending_df.filter(
                f"period_start not in ({to_sql_literals(retained)})"
            )
        self._table.replace(
            kpis_by(pending_df, "period_start"), partitions=published - retained
        )
        return sorted(self._table.partitions() - retained)

    def read(self) -> DataFrame:
        """Read all published reports. Growth is computed on read, so overwriting a period never leaves it stale."""
        reports_df = self._table.read()
        return with_revenue_growth(reports_df, "period_start").selectExpr(
            f"'{self._grain}' as grain", *reports_df.columns, "revenue_growth_pct"
        )

    def _start(self, day: date) -> date:
        return day - timedelta(
            days=day.weekday() if self._grain == "week" else day.day - 1
        )

    def _end(self, day: date) -> date:
        period_days = 7 if self._grain == "week" else monthrange(day.year, day.month)[1]
        return self._start(day) + timedelta(days=period_days - 1)

    def _previous_start(
        self, orders: DataFrame, start: date, published: set[str]
    ) -> date:
        """Return the start of the last non-empty period before ``start``, using ``published`` to bound the scan."""
        last_published = max(
            (day for day in map(date.fromisoformat, published) if day < start),
            default=None,
        )
        (max_order_date,) = (
            filter_by_date_range(orders, last_published, start - timedelta(days=1))
            .selectExpr("max(order_date)")
            .first()
        )
        return self._start(max_order_date) if max_order_date else start
