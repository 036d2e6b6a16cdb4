"""Idempotent jobs that append new orders and merge changes into the orders table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lastleg.functions.times import month_key
from lastleg.operators.keys import (
    last_per_key,
    semi_join_by_key,
    semi_join_by_position,
    anti_join_by_position,
)
from lastleg.operators.staging import checkpoint, checkpoint_measured, located
from lastleg.schema import ORDER_COLUMNS
from lastleg.sources.warehouse import OrdersTable

log = logging.getLogger(__name__)


class AppendSummary(NamedTuple):
    """Counts of feed rows added, and of rows skipped as duplicates or already stored."""

    added: int
    skipped: int


def append_new_orders(table: OrdersTable, feed: DataFrame) -> AppendSummary:
    """Deduplicate ``feed`` and append orders whose id has never been stored. Existing orders are not rewritten.

    The feed is read twice: first only the ids, to select the rows to append, and then those rows. Full rows are
    therefore shuffled only for the table write.
    """
    feed_df = located(feed, ORDER_COLUMNS)
    first_position = expr("first(file) as file"), expr("first(row_index) as row_index")
    id_counts_df = feed_df.groupBy("order_id").agg(
        expr("count(*) as copies"), *first_position
    )
    feed_ids_df, feed_metrics = checkpoint_measured(
        id_counts_df, sent_rows="coalesce(sum(copies), 0)"
    )
    existing_ids_df, existing_metrics = checkpoint_measured(
        semi_join_by_key(
            table.stored.read().select("order_id"), feed_ids_df, "order_id"
        )
    )
    added_count = feed_metrics["row_count"] - existing_metrics["row_count"]
    if added_count:
        # Existing ids appear twice in the union. Counting uses less memory than an anti join, which sorts both sides.
        grouped_by_id = feed_ids_df.unionByName(
            existing_ids_df, allowMissingColumns=True
        ).groupBy("order_id")
        new_ids_df = grouped_by_id.agg(
            expr("count(*) as listed"), *first_position
        ).filter("listed = 1")
        table.append(
            semi_join_by_position(
                feed_df, checkpoint(new_ids_df.select("file", "row_index"))
            )
        )
    summary = AppendSummary(added_count, feed_metrics["sent_rows"] - added_count)
    log.info("Appended the feed: %s", summary)
    return summary


def get_latest_changes(
    changes: DataFrame, columns: tuple[str, ...] = ORDER_COLUMNS
) -> DataFrame:
    """Return the change with the highest ``change_id`` for each order, including the given ``columns``."""
    selected_columns = dict.fromkeys(["order_id", "change_id", "is_deleted", *columns])
    return last_per_key(
        changes.selectExpr(*selected_columns), "order_id", ["change_id"]
    )


def merge_order_changes(table: OrdersTable, changes: DataFrame) -> list[str]:
    """Merge a change log of inserts, updates and deletes, and return the affected months.

    Only slices that contain an earlier version of a changed order are rewritten, all in one atomic commit.
    A change no newer than the order's last applied change is ignored, so a log can be replayed or applied in
    batches. Unchanged orders in those slices are copied to the new files without a shuffle or sort.
    """
    stored_df = table.stored.read(located=True).selectExpr(
        "order_id",
        "last_change_id",
        "concat_ws('/', month, slice) as held_in",
        "file",
        "row_index",
    )
    latest_df = checkpoint(get_latest_changes(changes))
    updates_df, metrics = checkpoint_measured(
        latest_df.join(
            semi_join_by_key(stored_df, latest_df, "order_id"), "order_id", "left"
        )
        .filter("last_change_id is null or change_id > last_change_id")
        .withColumns({"last_change_id": col("change_id"), "month": month_key()}),
        slices="collect_set(held_in)",
        months="collect_set(month)",
    )
    if metrics["row_count"]:
        unchanged_df = anti_join_by_position(
            table.stored.read(metrics["slices"], located=True), updates_df
        )
        table.revise(metrics["slices"], unchanged_df, updates_df)
    affected_months = sorted(
        {
            *metrics["months"],
            *(slice_name.partition("/")[0] for slice_name in metrics["slices"]),
        }
    )
    log.info(
        "Applied %d changes to the months %s", metrics["row_count"], affected_months
    )
    return affected_months
