"""CSV readers and writers for the order-level export and single-file reports."""

import json
import math
import posixpath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, spark_partition_id, substring_index

from lastleg.schema import ORDER_COLUMNS, ORDER_SCHEMA
from lastleg.sources.files import FileSystemClient
from lastleg.sources.numbering import with_global_position, scan_by_file
from lastleg.sources.versions import CommitLog, published_folder, publishing

# RFC 4180 quoting. By default Spark escapes with backslashes and trims whitespace on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "mode": "FAILFAST"}

_EXPORT_SORT_KEYS = ("order_date", "order_time", "order_id")

# Spark zero-pads the partition id in file names to five digits, so more tasks would break lexicographic ordering.
_MAX_EXPORT_TASKS = 100_000

# Approximate size of the delimiters, date and numeric fields in one record.
_ROW_OVERHEAD_BYTES = 55


def export_orders(
    orders: DataFrame,
    location: str,
    records_per_file: int = 2_000_000,
    bytes_per_file: int = 64 * 1024 * 1024,
) -> str:
    """Publish all orders as CSV files, replacing any previous export, and return the output directory.

    Records are globally sorted by date, time and id when files are read in name order. Each file is one range
    partition of about ``records_per_file`` records, or fewer if that would leave cores idle or make the average file
    larger than ``bytes_per_file``. File size matters because fields may contain line breaks, so the files are not
    splittable. Nulls and empty strings are both written as empty fields; all other values are written unchanged.
    The commit stores the record count of each file.
    """
    spark = orders.sparkSession
    export_df = orders.selectExpr(*ORDER_COLUMNS)
    string_bytes_sql = " + ".join(
        f"coalesce(octet_length({name}), 0L)"
        for name, dtype in export_df.dtypes
        if dtype == "string"
    )
    num_records, estimated_bytes = export_df.selectExpr(
        "count(*)", f"coalesce(sum({string_bytes_sql} + {_ROW_OVERHEAD_BYTES}), 0)"
    ).first()
    num_files = math.ceil(
        max(
            num_records / records_per_file,
            estimated_bytes / bytes_per_file,
            spark.sparkContext.defaultParallelism,
        )
    )
    num_partitions = min(num_files, _MAX_EXPORT_TASKS)
    sorted_df = export_df.repartitionByRange(
        num_partitions, *_EXPORT_SORT_KEYS
    ).sortWithinPartitions(*_EXPORT_SORT_KEYS)
    record_counts = {}
    with publishing(spark, location, record_counts=record_counts) as folder:
        record_counts[posixpath.basename(folder)] = _write_part_files(
            sorted_df, num_partitions, folder
        )
    return folder


def read_published_export(spark: SparkSession, location: str) -> DataFrame:
    """Read the current export with the order schema, adding each record's global ``position`` across the files.

    The files are scanned once if the commit stores their record counts. Otherwise an extra scan computes the counts.
    """
    folder = published_folder(spark, location)
    export_df = scan_by_file(
        spark,
        lambda reader: reader.schema(ORDER_SCHEMA).options(**_READ_OPTIONS).csv(folder),
    )
    counts_df = None
    if (
        committed_counts := CommitLog(spark, location)
        .current()
        .get("record_counts", {})
        .get(posixpath.basename(folder))
    ):
        counts_df = spark.sql(
            "select explode(from_json(?, 'map<string,bigint>')) as (file, records)",
            [json.dumps(committed_counts)],
        )
        export_df = export_df.withColumn(
            "file", substring_index(substring_index("file", "/", -1), "-", 2)
        )
    return with_global_position(export_df, counts_df).selectExpr(
        "position", *ORDER_COLUMNS
    )


def write_csv_file(report: DataFrame, path: str) -> None:
    """Write a summary table to a single CSV file at ``path``, preserving row order.

    A single task writes the file, so large tables should be sorted and checkpointed first. The file is written to a
    temporary sibling path and then renamed, so readers see either the old or the new file, never a partial write.
    """
    with FileSystemClient(report.sparkSession, path).replacing(path) as temp_path:
        report.coalesce(1).write.options(**_CSV_OPTIONS, maxRecordsPerFile=0).csv(
            temp_path
        )


def read_csv_file(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a file written by :func:`write_csv_file`. Empty fields are null if unquoted and empty strings if quoted."""
    # With the default nullValue, Spark would also parse a quoted empty field as null.
    return spark.read.schema(schema).options(**_READ_OPTIONS, nullValue="\0").csv(path)


def _write_part_files(
    rows: DataFrame, num_partitions: int, folder: str
) -> dict[str, int]:
    """Write one file per partition and return record counts keyed by file name prefix, such as ``part-00007``."""
    observation = Observation()
    # The counts are exact because the sketch has capacity for every partition id.
    partition_counts = expr(
        f"approx_top_k(task, {num_partitions}, {num_partitions}) as by_task"
    )
    observed_df = (
        rows.withColumn("task", spark_partition_id())
        .observe(observation, partition_counts)
        .drop("task")
    )
    observed_df.write.options(**_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=0).csv(
        folder
    )
    return {
        f"part-{partition_id:05}": num_records
        for partition_id, num_records in sorted(observation.get["by_task"])
    }
