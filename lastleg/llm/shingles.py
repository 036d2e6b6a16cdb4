"""Shingle sets ordered by corpus-wide document frequency, rarest first.

A shingle is a word n-gram, represented by a 64-bit hash. Counting shingles as rows would shuffle ten times the size of
the text, so they are shuffled as packed arrays. Documents are hash-partitioned into blocks, each block emits partial
counts per shingle bucket, and each bucket returns the frequencies of the shingles that occur in more than one document.
Even a shingle that occurs in most documents is sent to its bucket only once per block.

Within a bucket, shingles are identified by only 32 bits. A collision inflates the frequency of both shingles
consistently across all documents, which affects their sort order but cannot change a similarity.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, octet_length
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from lastleg.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
    run_offsets,
    mix_hash64,
)
from lastleg.llm.rows import document_key
from lastleg.llm.tasks import (
    repartition_and_group,
    repartition_evenly,
    required_group_count,
    hash_group_id,
)
from lastleg.llm.words import split_words

BLOCK_BYTES = 4 * 1024 * 1024
BUCKET_TEXT_BYTES = 8 * 1024 * 1024

# A ranked shingle packs its frequency class into the high bits and its hash into the low RANK_SHIFT bits. Below
# EXACT_FREQUENCIES the class equals the frequency; from there it increases by two each time the frequency doubles.
RANK_SHIFT = 56
EXACT_FREQUENCIES = 64

_ROW_BYTES = 64
_SET_SCHEMA = "repeats bigint, size bigint, digest binary, shared binary"


def build_ranked_sets(
    documents: DataFrame, shingle_size: int, threshold_percent: int
) -> DataFrame:
    """Return each distinct document's ``key``, row count (``repeats``) and shingle set ``size``.

    ``shared`` holds the ranked shingles that also occur in other documents, as ascending 64-bit integers. The other
    shingles sort before them and cannot match. Equal sets have the same ``digest``. Both columns are null if less than
    ``threshold_percent`` of the set is shared, since such a document cannot reach that similarity with any other.
    """
    texts = documents.select(
        document_key().alias("key"), col("text").cast("string").alias("text")
    )
    total_bytes = (
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_BYTES)).first()[0]
        or 0
    )
    num_blocks = required_group_count(total_bytes, BLOCK_BYTES)
    num_buckets = required_group_count(total_bytes, BUCKET_TEXT_BYTES)

    # Both passes reuse the same shuffle of the texts.
    partitioned_df = repartition_evenly(
        texts.withColumn("block", hash_group_id(num_blocks, "key")), "block", num_blocks
    )
    by_block = (
        partitioned_df.groupBy("block", "key", "text")
        .agg(expr("count(*) AS repeats"))
        .groupBy("block")
    )
    partial_counts = by_block.applyInArrow(
        lambda block: _emit_block_slots(block, shingle_size, num_buckets),
        "bucket int, sender int, slots binary, counts binary",
    )
    frequency_classes = repartition_and_group(
        partial_counts, "bucket", num_buckets
    ).applyInArrow(
        _compute_frequency_classes, "sender int, slots binary, classes binary"
    )
    return by_block.cogroup(
        repartition_and_group(frequency_classes, "sender", num_blocks)
    ).applyInArrow(
        lambda block, block_classes: _rank_block(
            block, block_classes, shingle_size, num_buckets, threshold_percent
        ),
        StructType([texts.schema["key"], *StructType.fromDDL(_SET_SCHEMA)]),
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a flat array, with per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words has one shingle, or none if it has no
    words.
    """
    words = split_words(pc.ascii_lower(texts))
    distinct_words = words.distinct.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )

    # Zero-pad short texts so that no shingle extends into the next text.
    starts = lengths_to_offsets(np.maximum(words.counts, shingle_size))
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = word_hashes[words.codes]
    window_hashes = padded[: starts[-1]]
    for step in range(1, shingle_size):
        window_hashes = mix_hash64(window_hashes) + padded[step : step + starts[-1]]

    counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_size + 1, 1), 0
    )
    hashes = window_hashes[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def _hashes_to_slots(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each shingle hash to a counter slot: the bucket in the high 32 bits, the id within it in the low 32 bits."""
    return ((hashes >> 32) * np.uint64(num_buckets)) >> 32 << 32 | hashes & 0xFFFFFFFF


def _emit_block_slots(block: pa.Table, shingle_size: int, num_buckets: int) -> pa.Table:
    slots = np.sort(
        _hashes_to_slots(
            shingle_sets(block["text"].combine_chunks(), shingle_size)[0], num_buckets
        )
    )
    slot_offsets = run_offsets(slots)
    slots = slots[slot_offsets[:-1]]
    counts = np.diff(slot_offsets)
    bucket_offsets = run_offsets(slots >> 32)
    return pa.table(
        {
            "bucket": (slots[bucket_offsets[:-1]] >> 32).astype(np.int32),
            "sender": np.full(
                len(bucket_offsets) - 1, block["block"][0].as_py(), np.int32
            ),
            "slots": to_binary_array(slots.astype(np.uint32), bucket_offsets),
            "counts": to_binary_array(
                np.minimum(counts, 0xFFFF).astype(np.uint16), bucket_offsets
            ),
        }
    )


def _compute_frequency_classes(partial_counts: pa.Table) -> pa.Table:
    shingle_ids, offsets = from_binary_array(partial_counts["slots"], np.uint32)
    counts, _ = from_binary_array(partial_counts["counts"], np.uint16)
    # Sorting the ids packed with their indices is several times faster than argsort.
    packed = np.sort(
        shingle_ids.astype(np.uint64) << 32
        | np.arange(len(shingle_ids), dtype=np.uint64)
    )
    order = packed.astype(np.uint32)
    id_offsets = run_offsets(packed >> 32)
    frequencies = np.diff(lengths_to_offsets(counts[order])[id_offsets])

    is_frequent = frequencies >= EXACT_FREQUENCIES
    frequencies[is_frequent] = np.minimum(
        EXACT_FREQUENCIES + 2 * np.log2(frequencies[is_frequent] / EXACT_FREQUENCIES),
        127,
    )
    classes = np.empty(len(shingle_ids), np.uint8)
    classes[order] = np.repeat(frequencies.astype(np.uint8), np.diff(id_offsets))

    shared_indices = np.flatnonzero(classes > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    slots = shingle_ids[shared_indices] | np.uint64(
        partial_counts["bucket"][0].as_py() << 32
    )
    return pa.table(
        {
            "sender": partial_counts["sender"],
            "slots": to_binary_array(slots, offsets),
            "classes": to_binary_array(classes[shared_indices], offsets),
        }
    )


def _rank_block(
    block: pa.Table,
    frequency_classes: pa.Table,
    shingle_size: int,
    num_buckets: int,
    threshold_percent: int,
) -> pa.Table:
    hashes, offsets = shingle_sets(block["text"].combine_chunks(), shingle_size)
    shared_slots = pa.array(from_binary_array(frequency_classes["slots"], np.uint64)[0])
    slot_indices = (
        pc.index_in(_hashes_to_slots(hashes, num_buckets), shared_slots)
        .fill_null(-1)
        .to_numpy()
    )
    shared_indices = np.flatnonzero(slot_indices >= 0)
    classes = from_binary_array(frequency_classes["classes"], np.uint8)[0][
        slot_indices[shared_indices]
    ]
    ranked = classes.astype(np.uint64) << RANK_SHIFT | hashes[shared_indices] >> (
        64 - RANK_SHIFT
    )

    sizes = np.diff(offsets)
    ranked_offsets = np.searchsorted(shared_indices, offsets)
    digests = [None] * len(sizes)
    shared = [None] * len(sizes)
    for row in np.flatnonzero(
        (sizes > 0) & (100 * np.diff(ranked_offsets) >= threshold_percent * sizes)
    ).tolist():
        digests[row] = xxh3_128_digest(hashes[offsets[row] : offsets[row + 1]])
        shared[row] = np.sort(
            ranked[ranked_offsets[row] : ranked_offsets[row + 1]]
        ).tobytes()
    return pa.table(
        {
            "key": block["key"],
            "repeats": block["repeats"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": pa.array(shared, pa.binary()),
        }
    )
