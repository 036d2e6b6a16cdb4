"""Line numbers and record positions for text and CSV scans, which Spark's readers do not expose."""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr

from lastleg.operators.ranking import running_totals
from lastleg.operators.staging import broadcast_if_small, checkpoint_measured
from lastleg.session import rebind_to_session, clone_session

# Each task reads its file split sequentially, so these columns sort records by file name, then by position in the file.
FILE_ORDER_COLUMNS = ("file", "split_start", "serial")

_SPLIT_KEYS = ("file", "split_start")
_FILE_PER_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 2**38,
    "spark.sql.files.openCostInBytes": 2**38,
    "spark.sql.files.maxPartitionNum": 2**31 - 1,
}


def with_file_order(scan_df: DataFrame) -> DataFrame:
    """Add :data:`FILE_ORDER_COLUMNS`. Their sort order is stable across runs, but their values may differ."""
    return scan_df.selectExpr(
        "*",
        "_metadata.file_path as file",
        "_metadata.file_block_start as split_start",
        "monotonically_increasing_id() as serial",
    )


def scan_by_file(
    spark: SparkSession, read: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Run ``read`` with one task per file, adding each record's ``file`` and its 0-based index in it, ``place``.

    A scan splits files according to the configuration of the session that created it. It is therefore created in a
    cloned session and rebound to the caller's through a union with an empty DataFrame.
    """
    scan_session = clone_session(spark, _FILE_PER_TASK_SETTINGS)
    # The lower 33 bits of the id are the row index within the partition.
    records_df = read(scan_session.read).selectExpr(
        "*",
        "_metadata.file_path as file",
        f"monotonically_increasing_id() % {2**33} as place",
    )
    return rebind_to_session(spark, records_df)


def first_record_per_file(records_df: DataFrame) -> DataFrame:
    """Return the first record of each file in a :func:`scan_by_file` result, without reading the rest.

    Spark plans a limit as a LocalLimit under a GlobalLimit. The DataFrame API cannot request the LocalLimit alone.
    """
    spark = records_df.sparkSession
    local_limit_plan = records_df.limit(1)._jdf.queryExecution().analyzed().child()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, local_limit_plan), spark
    )


def compute_line_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each split's offset (``shift``) from ``serial`` to line number.

    ``lines_df`` must be the materialized output of :func:`with_file_order`.
    """
    split_aggs = expr("count(*) as lines"), expr("max(serial) as last_serial")
    splits_df, metrics = checkpoint_measured(
        lines_df.groupBy(*_SPLIT_KEYS).agg(*split_aggs)
    )
    cumulative_df = running_totals(
        splits_df,
        ["split_start"],
        {"last_line": "lines"},
        ["file"],
        metrics["row_count"],
    )
    return broadcast_if_small(
        cumulative_df.selectExpr(*_SPLIT_KEYS, "last_line - last_serial as shift")
    )


def with_line_numbers(lines_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Add ``line_no``, 1-based per file, to any subset of the lines that ``offsets_df`` was computed from."""
    return lines_df.join(offsets_df, list(_SPLIT_KEYS)).selectExpr(
        *lines_df.columns, "serial + shift as line_no"
    )


def with_global_position(
    records_df: DataFrame, counts_df: DataFrame | None = None
) -> DataFrame:
    """Add a 1-based ``position`` across all files, in file name order, to a :func:`scan_by_file` result.

    Only per-file counts are accumulated, so the records are neither materialized nor shuffled. Pass ``counts_df``,
    the number of ``records`` in each ``file``, to skip the scan that counts them.
    """
    if counts_df is None:
        counts_df = records_df.groupBy("file").agg(expr("count(*) as records"))
    files_df, metrics = checkpoint_measured(counts_df)
    cumulative_df = running_totals(
        files_df, ["file"], {"reached": "records"}, row_count=metrics["row_count"]
    )
    offsets_df = broadcast_if_small(
        cumulative_df.selectExpr("file", "reached - records + 1 as first_position")
    )
    return records_df.join(offsets_df, "file").selectExpr(
        *records_df.columns, "first_position + place as position"
    )
