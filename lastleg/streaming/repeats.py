"""Streaming deduplication for an at-least-once order feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lastleg.functions.measures import MEASURED_COLUMNS


def deduplicate_order_stream(feed: DataFrame, *columns: str) -> DataFrame:
    """Emit each order once, in the first micro-batch that contains it. Requires the ``update`` output mode.

    Returns ``columns`` plus ``MEASURED_COLUMNS``. Duplicates must be exact copies.

    ``dropDuplicates`` would send all copies of an order to one task; an aggregation combines them before the
    shuffle. In a stream, ``current_timestamp`` is the checkpointed batch timestamp and is stable across retries, so
    an order is new if and only if it has been seen with a single batch timestamp. State is one entry per order,
    stored on disk by RocksDB. It never expires, because a duplicate can arrive arbitrarily late.
    """
    output_columns = list(dict.fromkeys([*columns, *MEASURED_COLUMNS]))
    return (
        feed.selectExpr(
            "order_id", *output_columns, "current_timestamp() as batch_time"
        )
        .groupBy("order_id", *output_columns)
        .agg(expr("min(batch_time) = max(batch_time) as is_new"))
        .filter("is_new")
        .selectExpr(*output_columns)
    )
