"""Parquet tables with atomic overwrite, append and partition overwrite."""

from collections.abc import Collection, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lastleg.session import rebind_to_session, clone_session
from lastleg.sources.versions import CommitLog, new_data_folder

Snapshot = dict[str, Any]

# Without concurrent output writers, every task sorts its rows by partition, which spills on large inputs.
# Set this in a separate session: another write fails if the value changes between its planning and execution.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class MicroBatch(NamedTuple):
    """Identifies a micro-batch of a named stream. Tables commit it with the rows so that replays can be detected."""

    stream: str
    number: int


class StoredTable:
    """A versioned Parquet table at ``location``. Values of ``partition_by`` must be non-null and path-safe.

    With multiple partition columns, identify a partition by its slash-joined values, or by the first value alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: str | Sequence[str] | None = None,
    ):
        self._spark = spark
        self._location = location
        self._partition_by = (
            [partition_by]
            if isinstance(partition_by, str)
            else list(partition_by or ())
        )
        self._versions = CommitLog(spark, location)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._versions.current())

    def has_batch(self, batch: MicroBatch) -> bool:
        """Return whether ``batch`` has already been committed."""
        return (
            self._versions.current().get("batches", {}).get(batch.stream, -1)
            >= batch.number
        )

    def commits_besides(self, stream_name: str) -> int:
        """Count the commits that are not micro-batches of ``stream_name``. Changes whenever another job writes."""
        latest_commit = self._versions.current()
        return latest_commit.get("version", 0) - (
            latest_commit.get("batches", {}).get(stream_name, -1) + 1
        )

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions as strings."""
        return {
            _partition_value(folder)
            for folder in self._versions.current().get("folders", [])
        }

    def snapshot(self) -> Snapshot:
        """Return the latest commit as a JSON-serializable dict that can be recorded in another commit."""
        return self._versions.current()

    def changed_since(self, snapshot: Snapshot) -> set[str]:
        """Return the partitions that have been written to or emptied since a :meth:`snapshot`."""
        changed_folders = set(snapshot.get("folders", [])) ^ set(
            self.snapshot().get("folders", [])
        )
        return set(map(_partition_value, changed_folders))

    def read(
        self,
        partitions: Collection[object] | None = None,
        snapshot: Snapshot | None = None,
        located: bool = False,
    ) -> DataFrame:
        """Read the table or the given ``partitions`` at ``snapshot`` (default: latest), isolated from later commits.

        If ``located`` is set, add each row's ``file`` and ``row_index`` in that file. Both are stable across reads.
        """
        commit = snapshot or self.snapshot()
        if not commit:
            raise FileNotFoundError(f"no table has been stored at {self._location}")
        folders, columns = commit["folders"], commit["columns"]
        if partitions is not None:
            selected_partitions = set(map(str, partitions))
            folders = [
                folder
                for folder in folders
                if _matches_partitions(folder, selected_partitions)
            ]
        if not folders:
            null_columns_sql = ", ".join(
                f"cast(null as {sql_type}) as {name}"
                for name, sql_type in columns.items()
            )
            null_location_sql = (
                ", string(null) as file, bigint(null) as row_index" if located else ""
            )
            return self._spark.sql(
                f"select {null_columns_sql}{null_location_sql} where false"
            )
        path_parts_sql = ", ".join([*self._partition_by, "_metadata.file_name"])
        location_exprs = (
            (
                f"concat_ws('/', {path_parts_sql}) as file",
                "_metadata.row_index as row_index",
            )
            if located
            else ()
        )
        schema = ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
        return (
            self._spark.read.schema(f"{schema}, write string")
            .option("basePath", f"{self._location}/data")
            .parquet(*(f"{self._location}/{folder}" for folder in folders))
            .selectExpr(*columns, *location_exprs)
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[object] | None = None,
        batch: MicroBatch | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite the table, or the given ``partitions``, with ``rows``. Partitions left empty are dropped.

        Set ``clustered`` to skip the sort if rows are already grouped by partition, as when read from a stored table.
        """
        base_commit = self._versions.current()
        retained_folders = []
        if partitions is not None:
            replaced_partitions = set(map(str, partitions))
            retained_folders = [
                folder
                for folder in base_commit.get("folders", [])
                if not _matches_partitions(folder, replaced_partitions)
            ]
        columns = dict(rows.dtypes)
        if retained_folders and columns != base_commit["columns"]:
            raise ValueError(
                f"rows with columns {columns} do not fit the stored {base_commit['columns']}"
            )
        batches = {
            **base_commit.get("batches", {}),
            **({batch.stream: batch.number} if batch else {}),
        }
        if clustered:
            rows = rebind_to_session(
                clone_session(rows.sparkSession, _UNSORTED_WRITE_SETTINGS), rows
            )
        self._versions.commit(
            base_commit,
            columns=columns,
            folders=retained_folders + self._write(rows),
            batches=batches,
        )

    def append(self, rows: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append ``rows`` without rewriting existing data."""
        self.replace(rows, partitions=(), batch=batch)

    def _write(self, rows: DataFrame) -> list[str]:
        folder = new_data_folder()
        path = f"{self._location}/{folder}"
        rows.write.parquet(path, partitionBy=self._partition_by or None)
        folders = [folder]
        for column in self._partition_by:
            listings = (
                (
                    parent,
                    self._versions.files.names(f"{self._location}/{parent}/{column}=*"),
                )
                for parent in folders
            )
            folders = [
                f"{parent}/{name}" for parent, names in listings for name in names
            ]
        return folders


def _partition_value(folder: str) -> str:
    return "/".join(segment.rpartition("=")[2] for segment in folder.split("/")[2:])


def _matches_partitions(folder: str, partitions: Collection[str]) -> bool:
    value = _partition_value(folder)
    return value in partitions or value.partition("/")[0] in partitions
