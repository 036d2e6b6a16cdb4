"""Order-level detail reports: enrichment, date filtering and drill-through."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lastleg.functions.measures import IS_CANCELLED
from lastleg.functions.times import hour_of_day, month_key
from lastleg.operators.joins import with_region
from lastleg.schema import ORDER_COLUMNS


def enrich_orders(
    orders: DataFrame, cities: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Add ``region``, ``is_cancelled``, ``month`` and ``order_hour`` to orders, keeping any ``passthrough_columns``."""
    return (
        with_region(orders, cities)
        .selectExpr(
            *ORDER_COLUMNS,
            *passthrough_columns,
            "region",
            f"{IS_CANCELLED} as is_cancelled",
        )
        .withColumns({"month": month_key(), "order_hour": hour_of_day()})
    )


def filter_by_date_range(
    orders: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return orders dated ``first`` to ``last`` inclusive, pruning month partitions when reading the stored table."""
    for bound, comparison in ((first, ">="), (last, "<=")):
        if bound is not None:
            orders = orders.filter(
                f"order_date {comparison} date '{bound.isoformat()}'"
            )
            if "month" in orders.columns:
                orders = orders.filter(f"month {comparison} '{bound.isoformat()[:7]}'")
    return orders


def drill_through(
    orders: DataFrame,
    first: date | None = None,
    last: date | None = None,
    **filters: str | int | Collection[str | int],
) -> DataFrame:
    """Return the orders that match the date range and the column ``filters``.

    Each filter maps an order column to one or more allowed values, such as ``city="Pune"`` or
    ``weather_conditions=["Fog", "Stormy"]``. All filters are pushed down to the Parquet scan.
    """
    filtered_df = filter_by_date_range(orders, first, last)
    for column, allowed in filters.items():
        values = [allowed] if isinstance(allowed, (str, int)) else list(allowed)
        filtered_df = filtered_df.filter(col(column).isin(values))
    return filtered_df.selectExpr(*ORDER_COLUMNS)
