"""Exactly-once streaming sinks.

Spark may replay a micro-batch after a failure. Tables record the batch ID in the same commit as the batch's
rows, so replays are detected and writes are idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lastleg.session import is_local, temporary_settings
from lastleg.sources.stored import MicroBatch, StoredTable

# Per-order and per-partner state is too large for the JVM heap. Explicit session settings override these defaults.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def start(
    stream_df: DataFrame,
    name: str,
    location: str,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    output_mode: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    Checkpoints are stored under ``location``, alongside the query's output tables.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{location}/checkpoints/{name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, MicroBatch(name, batch_id)
            )
        )
    )
    # A query copies the session config at startup, so the overrides are only needed until then.
    with temporary_settings(
        stream_df.sparkSession, _state_settings(stream_df.sparkSession)
    ):
        return writer.start()


def result_table(
    spark: SparkSession, location: str, partition_by: str | None = None
) -> StoredTable:
    """Return the output table of the job at ``location``."""
    return StoredTable(spark, f"{location}/current", partition_by)


class MergeOnReadTable:
    """A table of micro-batch rows that ``merge_fn`` reduces to one row per key, e.g. a sum or the latest record.

    Rewriting a large table for every small batch would cost more than processing the batch. Instead, batches are
    appended and merged at read time, and the table is compacted every ``compaction_interval`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        compaction_interval: int = 1,
    ):
        self.stored = StoredTable(spark, location)
        self._fold = merge_fn
        self._fold_every = compaction_interval

    def read(self) -> DataFrame:
        """Return the merged table, with one row per key."""
        return self._fold(self.stored.read())

    def add(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Write a micro-batch unless it has already been committed."""
        if self.stored.has_batch(batch):
            # Upstream stateful operators commit their state only after their output is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        elif batch.number % self._fold_every == 0 and self.stored.exists():
            self.stored.replace(
                self._fold(self.stored.read().unionByName(batch_df)), batch=batch
            )
        else:
            self.stored.append(batch_df, batch)


def _state_settings(spark: SparkSession) -> dict[str, str]:
    settings = {
        key: spark.conf.get(key, value) for key, value in _STATE_STORE_SETTINGS.items()
    }
    if is_local(spark):
        # Cap the partition count: Spark never coalesces stateful partitions, and each writes files in every batch.
        settings[_SHUFFLE_PARTITIONS_KEY] = str(
            min(
                int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
                spark.sparkContext.defaultParallelism,
            )
        )
    return settings
