"""Helpers for writing and reading sets of small result tables."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lastleg.sources.stored import StoredTable
from lastleg.sources.versions import CommitLog, published_folder

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently. Small Spark jobs mostly wait, so running them serially leaves cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write each table as Parquet to ``<folder>/<name>``, and return DataFrames that read the written files."""

    def write_table(name: str) -> DataFrame:
        tables[name].write.parquet(f"{folder}/{name}")
        return spark.read.schema(tables[name].schema).parquet(f"{folder}/{name}")

    return dict(
        zip(
            tables,
            run_concurrently(spark, [partial(write_table, name) for name in tables]),
        )
    )


def read_published(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table from the latest version at ``location``, via its pinned snapshot or the version's folder."""
    if snapshot := CommitLog(spark, location).current().get("snapshots", {}).get(name):
        return StoredTable(spark, f"{location}/{name}").read(snapshot=snapshot)
    return spark.read.parquet(f"{published_folder(spark, location)}/{name}")
