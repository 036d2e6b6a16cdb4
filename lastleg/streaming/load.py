"""Streaming ingestion of raw order records into the warehouse."""

import math
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from lastleg.operators.staging import checkpoint
from lastleg.quality.validation import conform_orders
from lastleg.schema import ORDER_COLUMNS
from lastleg.sources.files import FileSystemClient
from lastleg.sources.inputs import stream_files
from lastleg.sources.stored import MicroBatch
from lastleg.sources.versions import publish_if_absent
from lastleg.sources.warehouse import OrdersTable, Warehouse
from lastleg.streaming.sinks import start

_STREAM_NAME = "load"


def load_continuously(
    extract_df: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Append valid records with new order ids to the orders at ``location``, and quarantine the rest unmodified.

    Seen ids are kept in Spark's state store, so a micro-batch never reads the table and its cost is proportional to
    its size. Ids written by other jobs are added to the state on startup. Within a micro-batch, duplicates are
    resolved by keeping the lowest ``row_id``.
    """
    warehouse = Warehouse(extract_df.sparkSession, location)
    orders_table = warehouse.orders
    quarantine_table = warehouse.rejected_records
    records_df = conform_orders(
        extract_df.selectExpr("*", f"struct({', '.join(ORDER_COLUMNS)}) as given")
    )
    first_row_ids_df = _first_valid_row_ids(
        records_df,
        _stream_stored_ids(
            extract_df.sparkSession, orders_table, f"{location}/stored_ids"
        ),
    )

    def load_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        # Materialize even on a replay, since the state is committed only after all rows have been consumed.
        batch_df = checkpoint(batch_df)
        accepted_ids_df = batch_df.filter("winner is not null").selectExpr(
            "winner as row_id", "true as is_loaded"
        )
        flagged_df = batch_df.filter("winner is null").join(
            accepted_ids_df, "row_id", "left"
        )
        if not quarantine_table.has_batch(batch):
            rejected_df = flagged_df.filter("is_loaded is null").hint("rebalance")
            cause_sql = "if(is_valid, 'duplicate', 'invalid') as cause"
            quarantine_table.append(
                rejected_df.selectExpr("row_id", "given.*", cause_sql, "problems"),
                batch,
            )
        if not orders_table.stored.has_batch(batch):
            orders_table.append(flagged_df.filter("is_loaded"), batch)

    return start(
        records_df.unionByName(first_row_ids_df, allowMissingColumns=True),
        _STREAM_NAME,
        location,
        load_batch,
        "update",
        every,
    )


def load_backlog(
    extract_df: DataFrame,
    location: str,
    rows_per_file: int = 1_000_000,
    files_per_batch: int = 1000,
) -> None:
    """Backfill a table of records in bounded batches, as if they had arrived in ``row_id`` order.

    A table's files are unordered, so it is first range-partitioned by ``row_id``, then fed to the streaming load
    one batch of files at a time. Each location supports one backlog: a second call resumes the first.
    """
    spark = extract_df.sparkSession
    fs = FileSystemClient(extract_df.sparkSession, location)
    inbox_folder = f"{location}/backlog/inbox"

    def repartition_by_row_id() -> DataFrame:
        return extract_df.repartitionByRange(
            max(math.ceil(extract_df.count() / rows_per_file), 1), "row_id"
        )

    def load_inbox() -> None:
        load_continuously(
            stream_files(spark, inbox_folder, "order_extract"), location
        ).awaitTermination()

    pending_folder = publish_if_absent(
        spark, f"{location}/backlog", repartition_by_row_id
    )
    if fs.exists(inbox_folder):
        load_inbox()
    for file_names in batched(
        _list_sorted_part_files(fs, pending_folder), files_per_batch
    ):
        for file_name in file_names:
            fs.rename(f"{pending_folder}/{file_name}", f"{inbox_folder}/{file_name}")
        load_inbox()


def _list_sorted_part_files(fs: FileSystemClient, folder: str) -> list[str]:
    return sorted(
        fs.names(f"{folder}/part-*"), key=lambda file_name: int(file_name.split("-")[1])
    )


def _stream_stored_ids(
    spark: SparkSession, orders_table: OrdersTable, folder: str
) -> DataFrame:
    """Stream the table's order ids, re-exporting them only if another job has modified the table."""
    num_external_commits = orders_table.stored.commits_besides(_STREAM_NAME)
    if num_external_commits and not FileSystemClient(spark, folder).exists(
        f"{folder}/{num_external_commits}/_SUCCESS"
    ):
        orders_table.stored.read().select("order_id").write.parquet(
            f"{folder}/{num_external_commits}", mode="append"
        )
    return spark.readStream.schema("order_id string").parquet(f"{folder}/*")


def _first_valid_row_ids(records_df: DataFrame, stored_ids_df: DataFrame) -> DataFrame:
    """Return the ``row_id`` of the first valid record for each new order id, in a ``winner`` column.

    Partial aggregation combines the duplicates of a placeholder id before the shuffle. An id is new if it has been
    seen at only one batch timestamp, which is stable across retries. Stored ids count as seen at the Unix epoch.
    """
    candidates_df = records_df.selectExpr(
        "inline(if(is_valid, array(struct(order_id, row_id)), null))",
        "now() as seen_at",
    )
    existing_df = stored_ids_df.selectExpr(
        "order_id", "bigint(null) as row_id", "timestamp_seconds(0) as seen_at"
    )
    first_row_id = expr("if(min(seen_at) = max(seen_at), min(row_id), null) as winner")
    return (
        candidates_df.unionByName(existing_df)
        .groupBy("order_id")
        .agg(first_row_id)
        .filter("winner is not null")
        .select("winner")
    )
