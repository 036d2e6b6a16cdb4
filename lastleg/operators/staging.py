"""Materialization of intermediate results that are read more than once.

Results are checkpointed to shared storage, so they survive executor loss. Metrics are collected during the write,
so size-dependent decisions need no extra scan.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from lastleg.sources.workspace import ensure_checkpoint_folder, new_scratch_folder

# Applies to the raw row size. The broadcast hash table takes about four times as much memory.
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, truncating the lineage."""
    ensure_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_measured(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Return a checkpoint of ``rows`` and its observed metrics: ``row_count`` and each named SQL aggregate."""
    observation = Observation()
    metric_exprs = {"row_count": "count(*)", **aggregates}
    observed_df = rows.observe(
        observation, *(expr(f"{sql} as {name}") for name, sql in metric_exprs.items())
    )
    return checkpoint(observed_df), observation.get


def materialize_as_parquet(
    rows: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. Unlike a checkpoint, this supports column pruning."""
    path = new_scratch_folder(rows.sparkSession, label)
    rows.write.options(**options or {}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def located(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and add ``file`` and ``row_index``, which form a unique row id that is stable across reads.

    Input that is not a plain Parquet scan is materialized as Parquet first.
    """
    if not _is_plain_parquet_scan(rows):
        rows = materialize_as_parquet(rows.select(*columns), "located")
    return rows.selectExpr(
        *columns,
        "xxhash64(_metadata.file_path) as file",
        "_metadata.row_index as row_index",
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint a join side, and add a broadcast hint only if its measured size is within the limit.

    Spark cannot estimate the size of an aggregate or a join result, so it would shuffle the large side before
    detecting that this one is small. Above the limit, the join remains a regular shuffle join.
    """
    row_size_sql = " + ".join(_field_size_sql(field) for field in rows.schema)
    checkpointed_df, metrics = checkpoint_measured(
        rows, size=f"coalesce(sum({row_size_sql}), 0)"
    )
    return broadcast_within_limit(checkpointed_df, metrics["size"])


def broadcast_within_limit(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to a join side if its known size is within the limit."""
    return broadcast(rows) if size_bytes <= BROADCAST_LIMIT_BYTES else rows


def _is_plain_parquet_scan(rows: DataFrame) -> bool:
    """Check for a single-path Parquet scan. ``_metadata`` is not enough: joins and multi-path scans can repeat rows."""
    plan = rows._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return False
    return plan.relation().location().rootPaths().size() == 1


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({field.name}), 0)"
    if isinstance(field.dataType, ArrayType):
        return f"16L + 8L * coalesce(array_size({field.name}), 0)"
    return "16L"
