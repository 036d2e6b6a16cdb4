"""Atomic replacement of outputs using a commit log, so readers never see missing or partial data.

Spark's overwrite mode deletes before it writes, so a failed job leaves nothing to read. Instead, every write
goes to a new folder, and a small commit file then lists the folders of the current version::

    <location>/data/write=<id>/...
    <location>/commits/0000000001.json

Nothing is deleted, since a reader may still be using an earlier version. :func:`superseded_folders` lists what can be
cleaned up, and only the latest commit file is needed. A location supports a single writer and any number of readers.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lastleg.sources.files import FileSystemClient


class CommitLog:
    """Reads and writes the commit files of one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.files = FileSystemClient(spark, location)
        self._commits = f"{location}/commits"
        self._seen = 0

    def current(self) -> dict[str, Any]:
        """Return the latest commit, including its ``version``, or an empty dict if there is none."""
        if not (self._seen and self.files.exists(self._file(self._seen))):
            self._seen = int(
                (self.files.last_name(f"{self._commits}/[0-9]*.json") or "0").partition(
                    "."
                )[0]
            )
        # Versions are contiguous, so a long-lived reader probes for the next one instead of listing them all again.
        while self.files.exists(self._file(self._seen + 1)):
            self._seen += 1
        return (
            json.loads(self.files.read_text(self._file(self._seen)))
            if self._seen
            else {}
        )

    def commit(self, base_commit: dict[str, Any], **changes: Any) -> dict[str, Any]:
        """Commit ``changes`` on top of ``base_commit``. Fails if another writer has committed since."""
        new_commit = {
            **base_commit,
            **changes,
            "version": base_commit.get("version", 0) + 1,
        }
        self.files.create_text(
            self._file(new_commit["version"]), json.dumps(new_commit, indent=1)
        )
        return new_commit

    def _file(self, version: int) -> str:
        return f"{self._commits}/{version:010d}.json"


def new_data_folder() -> str:
    """Return a unique data folder path, relative to the output location."""
    return f"data/write={uuid.uuid4().hex}"


@contextmanager
def publishing(spark: SparkSession, location: str, **metadata: Any) -> Iterator[str]:
    """Yield a new folder to write to. On success, commit it with ``metadata`` as ``location``'s current version."""
    commit_log = CommitLog(spark, location)
    base_commit = commit_log.current()
    folder = new_data_folder()
    yield f"{location}/{folder}"
    commit_log.commit(base_commit, folders=[folder], **metadata)


def publish_if_absent(
    spark: SparkSession, location: str, build_df: Callable[[], DataFrame]
) -> str:
    """Publish a table as Parquet at ``location`` unless it is already published, and return its folder."""
    if not CommitLog(spark, location).current():
        with publishing(spark, location) as folder:
            build_df().write.parquet(folder)
    return published_folder(spark, location)


def published_folder(spark: SparkSession, location: str) -> str:
    """Return the latest folder published at ``location``, or ``location`` itself if it has no commits."""
    latest_commit = CommitLog(spark, location).current()
    return f"{location}/{latest_commit['folders'][0]}" if latest_commit else location


def superseded_folders(spark: SparkSession, location: str) -> list[str]:
    """List the data folders that the latest commit does not reference. Safe to delete while no job is using them."""
    commit_log = CommitLog(spark, location)
    referenced_names = {
        folder.split("/")[1] for folder in commit_log.current().get("folders", [])
    }
    folder_names = commit_log.files.names(f"{location}/data/write=*")
    return [
        f"{location}/data/{name}"
        for name in folder_names
        if name not in referenced_names
    ]
