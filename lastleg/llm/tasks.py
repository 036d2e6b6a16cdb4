"""Helpers for distributing work to Python tasks in bounded batches and materializing the results."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lastleg.llm.arrays import iter_text_slices
from lastleg.operators.staging import (
    materialize_as_parquet,
    checkpoint,
    checkpoint_measured,
)
from lastleg.session import is_local, temporary_settings

_GROUPS_PER_TASK = 32
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SPILL_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(2**25),
}


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Let the Python workers of a local session import this library even if it is not installed."""
    if is_local(spark):
        environment = spark.sparkContext.environment
        root = str(Path(__file__).resolve().parents[2])
        paths = [
            path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
        ]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, root]))


def sanitize_text(column: str = "text") -> Column:
    """Make a text column safe to decode in Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, passing a few megabytes of whole texts per call."""
    add_library_to_worker_path(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice]).cast(arrow_type)
            for row_slice in iter_text_slices(texts)
        ]
        return pa.concat_arrays(results) if results else pa.array([], arrow_type)

    return arrow_udf(apply_in_slices, spark_type)(sanitize_text())


def required_group_count(total_size: int, group_size: int) -> int:
    """Return the number of groups of ``group_size`` needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-total_size // group_size))


def hash_group_id(num_groups: int | Column, *keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic id below ``num_groups``, so a retried task assigns rows to the same groups."""
    return pmod(xxhash64(*keys), lit(num_groups)).cast("int")


def repartition_evenly(df: DataFrame, group_column: str, num_groups: int) -> DataFrame:
    """Repartition by an integer group id below ``num_groups``, spreading the groups evenly across partitions.

    Hash partitioning a few large groups would cause skew, leaving some partitions with several and others empty.
    """
    spark = df.sparkSession
    add_library_to_worker_path(spark)
    num_partitions = max(
        min(num_groups, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        num_groups // _GROUPS_PER_TASK,
    )
    return df.repartitionById(num_partitions, col(group_column))


def repartition_and_group(
    df: DataFrame, group_column: str, num_groups: int
) -> GroupedData:
    """Apply :func:`repartition_evenly` and group by ``group_column``, ready for a grouped map UDF."""
    return repartition_evenly(df, group_column, num_groups).groupBy(group_column)


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and let Spark clean up its upstream shuffle files immediately."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return checkpoint(df.select("*"))


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`checkpoint_rows`, but also return ``row_count`` and the value of each named SQL aggregate."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return checkpoint_measured(df, **aggregates)


def spill_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize wide rows in the shared directory as zstd Parquet, with row groups small enough to buffer in a task."""
    return materialize_as_parquet(df, purpose, _SPILL_WRITE_OPTIONS)
