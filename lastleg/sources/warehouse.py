"""Warehouse tables: orders, the city lookup and the quarantine tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lastleg.functions.times import month_key
from lastleg.schema import ORDER_COLUMNS
from lastleg.sources.stored import MicroBatch, StoredTable

SLICE_KEYS = ("month", "slice")

# Metadata columns stored with each order, and the SQL defaults used when the input lacks them.
_METADATA_DEFAULTS = {
    "row_id": "bigint(null)",
    "last_change_id": "bigint(null)",
    "is_deleted": "false",
}
_MIN_SLICES = 2


class OrdersTable:
    """Orders table with one row per order id, partitioned by month and subpartitioned into ``slices``.

    A slice is the unit that a correction rewrites. Slices split a month by date range and a day by a hash of the
    order id, so their granularity can scale with the table size. The slice count defaults to one per 64 shuffle
    partitions and may differ between writes.

    Deleted orders are kept as tombstones, so that a resent order or an older change cannot restore them.
    """

    def __init__(self, spark: SparkSession, location: str, slices: int | None = None):
        self.stored = StoredTable(spark, location, partition_by=SLICE_KEYS)
        self._slices = slices or max(
            _MIN_SLICES, int(spark.conf.get("spark.sql.shuffle.partitions")) // 64
        )

    def read(self) -> DataFrame:
        """Read the non-deleted orders, with ``month`` and, where known, ``last_change_id`` and the extract's ``row_id``."""
        return self.stored.read().filter("not is_deleted").drop("is_deleted", "slice")

    def replace(
        self, orders: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the table, or partitions such as ``2026-03`` and ``2026-03/1``, with ``orders``."""
        self.stored.replace(_prepare_for_storage(orders, self._slices), partitions)

    def revise(
        self, partitions: Collection[str], retained_df: DataFrame, orders: DataFrame
    ) -> None:
        """Overwrite ``partitions`` with ``orders`` plus the stored rows in ``retained_df``, which keep their slices."""
        self.stored.replace(
            retained_df.unionByName(_prepare_for_storage(orders, self._slices)),
            partitions,
            clustered=True,
        )

    def append(self, orders: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append orders whose ids are known to be new."""
        self.stored.append(_prepare_for_storage(orders, self._slices), batch)

    def compact(self) -> None:
        """Compact the small files left by appends into fewer, larger files."""
        self.replace(self.stored.read())


class Warehouse:
    """The ingested tables and the locations of their derived outputs, under one root folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.orders = OrdersTable(spark, f"{location}/orders")
        self.cities = StoredTable(spark, f"{location}/cities")
        self.rejected_lines = StoredTable(spark, f"{location}/rejected_lines")
        self.rejected_records = StoredTable(spark, f"{location}/rejected_records")

        self.kpi_results = f"{location}/kpi_results"
        self.rca_results = f"{location}/rca_results"
        self.report_files = f"{location}/report_files"
        self.period_reports = f"{location}/period_reports"
        self.dashboard = f"{location}/dashboard"


def cluster_orders(orders: DataFrame, *subpartition_columns: str) -> DataFrame:
    """Cluster orders for data skipping on date, city and status filters. Requires a ``month`` column.

    Each file covers few dates, and its rows are sorted to keep Parquet's page statistics selective. Rebalancing
    splits skewed dates across tasks and coalesces small ones.
    """
    return orders.hint(
        "rebalance", "order_date", *subpartition_columns
    ).sortWithinPartitions(
        "month", *subpartition_columns, "order_date", "city", "order_status"
    )


def _prepare_for_storage(orders: DataFrame, slices: int) -> DataFrame:
    metadata_exprs = (
        name if name in orders.columns else f"{default} as {name}"
        for name, default in _METADATA_DEFAULTS.items()
    )
    bucket_sql = f"(day(order_date) - 1) * {slices} + pmod(hash(order_id), {slices})"
    partition_columns = {
        "month": month_key(),
        "slice": expr(f"int(({bucket_sql}) div 31)"),
    }
    return cluster_orders(
        orders.selectExpr(*ORDER_COLUMNS, *metadata_exprs).withColumns(
            partition_columns
        ),
        "slice",
    )
