"""Exact deduplication using Grace hashing.

Records are spilled to the shared directory and hash-partitioned by content. A bucket that fits the memory budget is
deduplicated in an open-addressing hash table that compares full contents, so a hash collision can never merge two
different texts. Oversized buckets are spilled and recursively repartitioned with a new hash seed.

Rehashing cannot fix skew caused by duplicates of a single text, so each task pre-aggregates its duplicates into one
record before every spill. Even a hot key that makes up a third of the input shrinks at each recursion level, while
its member ids remain in the spill files.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    struct,
    unhex,
)
from xxhash import xxh3_64_intdigest

from lastleg.llm.arrays import run_offsets, iter_text_slices
from lastleg.llm.rows import select_one_row_per_key
from lastleg.llm.tasks import (
    repartition_and_group,
    add_library_to_worker_path,
    required_group_count,
    hash_group_id,
    spill_to_parquet,
)
from lastleg.operators.staging import broadcast_within_limit, checkpoint_measured

HASH_TABLE_BYTES = 32 * 1024 * 1024

_RECORD_OVERHEAD_BYTES = 128
# A hash table accepts this many records regardless of size. Otherwise duplicates of a huge text would never be compared.
_MIN_RECORDS = 8
_PARTIAL_GROUP_SCHEMA = "members array<bigint>, keep_id bigint, group_size bigint"


def find_exact_duplicates(
    documents: DataFrame,
    content: Column | None = None,
    table_bytes: int = HASH_TABLE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the group key ``content_sha256`` for every row.

    Rows are duplicates when their ``content`` is byte-identical. It defaults to ``text``; pass an expression to
    normalise first. Null content is treated as empty. Exactly one row per group is marked ``kept``: the one with the
    largest ``doc_id``, with ties broken arbitrarily and null ids ranked last. Other columns are ignored, and empty
    input returns an empty result.
    """
    add_library_to_worker_path(documents.sparkSession)
    doc_id = col("doc_id").cast("bigint")
    records = documents.select(
        doc_id.alias("record"),
        doc_id.alias("keep_id"),
        lit(1).cast("bigint").alias("group_size"),
        _content_as_binary(content).alias("content"),
    )
    partial_groups = records.mapInArrow(
        _deduplicate_batches, f"{_PARTIAL_GROUP_SCHEMA}, content binary"
    )
    return _settle(partial_groups, table_bytes, level=0).withColumnRenamed(
        "record", "doc_id"
    )


def drop_exact_duplicates(
    documents: DataFrame, content: Column | None = None
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as ``kept``, with all their columns."""
    retained_keys = (
        find_exact_duplicates(documents, content)
        .filter("kept")
        .select(struct("doc_id", "content_sha256").alias("key"))
    )
    key = struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        _sha256(_content_as_binary(content)),
    )
    return select_one_row_per_key(documents, key, retained_keys)


def first_occurrence_indices(contents: list[bytes]) -> list[int]:
    """Return the index of each value's first occurrence, using linear probing with a load factor of at most 0.5."""
    mask = (1 << (2 * len(contents)).bit_length()) - 1
    slots = [-1] * (mask + 1)
    first_indices = []
    for index, content in enumerate(contents):
        slot = xxh3_64_intdigest(content) & mask
        while slots[slot] >= 0 and contents[slots[slot]] != content:
            slot = (slot + 1) & mask
        if slots[slot] < 0:
            slots[slot] = index
        first_indices.append(slots[slot])
    return first_indices


def _settle(partial_groups: DataFrame, table_bytes: int, level: int) -> DataFrame:
    """Return the deduplication result for each member of ``partial_groups``, recursing on oversized buckets."""
    weight = least(
        octet_length("content") + _RECORD_OVERHEAD_BYTES,
        lit(table_bytes // _MIN_RECORDS),
    )
    spilled = spill_to_parquet(
        partial_groups.withColumns(
            {"record": monotonically_increasing_id(), "weight": weight}
        ),
        "grace",
    )

    # Target half-full buckets so that random variation rarely causes an overflow.
    total_weight = spilled.agg(F.sum("weight")).first()[0] or 0
    num_buckets = required_group_count(2 * total_weight, table_bytes)
    records = spilled.drop("members").withColumn(
        "bucket", hash_group_id(num_buckets, lit(level), "content")
    )
    bucket_loads = records.groupBy("bucket").agg(
        (F.sum("weight") / table_bytes).alias("load")
    )
    oversized_buckets, metrics = checkpoint_measured(bucket_loads.filter("load > 1"))

    if metrics["row_count"]:
        oversized_buckets = broadcast_within_limit(
            oversized_buckets, 32 * metrics["row_count"]
        )
        salted = records.join(oversized_buckets, "bucket").withColumn(
            "part", hash_group_id(expr("ceil(2 * load)"), "record")
        )
        reaggregated = salted.groupBy("bucket", "part").applyInArrow(
            _fold, partial_groups.schema
        )
        results = _deduplicate_in_memory(
            records.join(oversized_buckets, "bucket", "left_anti"), num_buckets
        )
        results = results.unionByName(_settle(reaggregated, table_bytes, level + 1))
    else:
        results = _deduplicate_in_memory(records, num_buckets)
    return _explode_group_members(
        spilled.select("record", "members").join(results, "record")
    )


def _deduplicate_in_memory(records: DataFrame, num_buckets: int) -> DataFrame:
    groups = repartition_and_group(records, "bucket", num_buckets).applyInArrow(
        _fold, f"{_PARTIAL_GROUP_SCHEMA}, content binary"
    )
    return _explode_group_members(
        groups.select("*", lit(True).alias("kept"), _sha256(col("content")))
    )


def _explode_group_members(groups: DataFrame) -> DataFrame:
    members = groups.drop("record").select(
        "*", posexplode("members").alias("place", "record")
    )
    return members.selectExpr(
        "record",
        "keep_id",
        "group_size",
        "kept AND place = 0 AS kept",
        "content_sha256",
    )


def _fold(records: pa.Table) -> pa.Table:
    """Aggregate to one row per distinct content. ``members`` lists its record ids, starting with the one to keep."""
    first_indices = np.array(
        first_occurrence_indices(records["content"].to_numpy().tolist())
    )
    sort_keys = pa.table(
        {
            "first": first_indices,
            "keep_id": records["keep_id"],
            "place": np.arange(len(first_indices)),
        }
    )
    order = sort_keys.sort_by([("first", "ascending"), ("keep_id", "descending")])[
        "place"
    ].to_numpy()
    offsets = run_offsets(first_indices[order])
    keep_indices = order[offsets[:-1]]
    return pa.table(
        {
            "members": pa.ListArray.from_arrays(
                offsets, records["record"].take(order).combine_chunks()
            ),
            "keep_id": records["keep_id"].take(keep_indices),
            "group_size": np.add.reduceat(
                records["group_size"].to_numpy()[order], offsets[:-1]
            ),
            "content": records["content"].take(keep_indices),
        }
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_slices(batch["content"]):
            yield from _fold(pa.table(batch[chunk])).to_batches()


def _content_as_binary(content: Column | None) -> Column:
    return coalesce(
        (col("text") if content is None else content).cast("binary"), lit(b"")
    )


def _sha256(content: Column) -> Column:
    return unhex(sha2(content, 256)).alias("content_sha256")
