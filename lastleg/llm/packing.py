"""Best-fit bin packing of pieces into training sequences, with a lower bound to measure the optimality gap.

Pieces are hashed into partitions of bounded size and packed by best-fit decreasing. Dual feasible functions give a
lower bound on each partition's sequence count; a partition that meets it is provably optimal and final. Partitions
with an optimality gap retain their full sequences, and the rest are reshuffled across partitions and repacked.
A repacking is accepted only if it uses no more sequences than before, so a round never makes the result worse.

The rounds shuffle only ids and lengths. The full rows are shuffled once, to join them with their placements.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from lastleg.llm.arrays import lengths_to_offsets
from lastleg.llm.tasks import (
    repartition_and_group,
    required_group_count,
    hash_group_id,
    spill_to_parquet,
)
from lastleg.operators.staging import checkpoint_measured

_STEP_FUNCTIONS = 20
_PLACEMENT_SCHEMA = (
    "item bigint, length bigint, sequence_id bigint, offset bigint, partition_id bigint, "
    "partition_sequences bigint, lower_bound bigint, full_sequences bigint, exchanged boolean"
)
_OUTPUT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition_id",
    "partition_sequences",
    "lower_bound",
)


def pack_pieces(
    pieces: DataFrame, capacity: int, partition_pieces: int = 32_768, exchanges: int = 3
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset``. Pieces are contiguous from offset 0.

    Also adds the row's final ``partition_id``, that partition's sequence count (``partition_sequences``) and the
    ``lower_bound`` on that count. Repacking stops when no optimality gap remains, when a round saves no sequences, or
    after ``exchanges`` rounds.

    Every row is placed independently, including duplicates. Input columns are preserved, unless an added column has
    the same name and replaces them. A row whose ``length`` is null, below 1 or above ``capacity`` cannot be placed and
    gets nulls. Ties in length are broken by input order. Empty input gives an empty result.
    """
    items = spill_to_parquet(
        pieces.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("item")
        ),
        "pieces",
    )
    # Start with each piece in its own sequence.
    pending = items.selectExpr(
        "item", "bigint(row.length) AS length", "item AS sequence_id"
    )
    pending = pending.filter(col("length").between(1, capacity))
    num_pending_pieces = num_pending_sequences = pending.count()

    final_placements = []
    for round_index in range(exchanges + 1):
        num_partitions = required_group_count(num_pending_pieces, partition_pieces)
        partitioned = pending.withColumn(
            "partition", hash_group_id(num_partitions, lit(round_index), "sequence_id")
        )
        round_placements, metrics = checkpoint_measured(
            repartition_and_group(
                partitioned, "partition", num_partitions
            ).applyInArrow(
                lambda table: _repack_partition(table, capacity), _PLACEMENT_SCHEMA
            ),
            sequences="count_if(offset = 0)",
            waiting_pieces="count_if(exchanged)",
            waiting_sequences="count_if(exchanged AND offset = 0)",
        )
        converged = num_partitions == 1 or (
            round_index > 0 and metrics["sequences"] == num_pending_sequences
        )
        if converged or round_index == exchanges or not metrics["waiting_pieces"]:
            final_placements.append(round_placements)
            break
        final_placements.append(_retained_pieces(round_placements))
        pending = round_placements.filter("exchanged").select(
            "item", "length", "sequence_id"
        )
        num_pending_pieces = metrics["waiting_pieces"]
        num_pending_sequences = metrics["waiting_sequences"]

    placements = reduce(DataFrame.unionByName, final_placements).select(
        "item", *_OUTPUT_COLUMNS
    )
    input_columns = [
        col("row")[name].alias(name)
        for name in pieces.columns
        if name.lower() not in _OUTPUT_COLUMNS
    ]
    return items.join(placements.hint("shuffle_hash"), "item", "left").select(
        *input_columns, *_OUTPUT_COLUMNS
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated token ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, assigning items longest first to the fullest bin that can hold them."""
    bins = np.empty(len(lengths), np.int64)
    residual_capacities: list[int] = []
    bins_by_residual: dict[int, list[int]] = defaultdict(list)
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_index = bisect_left(residual_capacities, length)
        if best_fit_index == len(residual_capacities):
            bin_id = num_bins
            residual = capacity
            num_bins = num_bins + 1
        else:
            residual = residual_capacities[best_fit_index]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residual_capacities[best_fit_index]
        bins[item] = bin_id
        if not bins_by_residual[residual - length]:
            insort(residual_capacities, residual - length)
        bins_by_residual[residual - length].append(bin_id)
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins, using the dual feasible functions of Fekete and Schepers (2001).

    A dual feasible function rescales items so that any set that fits in one bin still fits, so the rescaled total is a
    valid bound. Each candidate function ignores items below a threshold, counts items above ``capacity - threshold`` as
    a full bin, and either leaves the others unchanged or rounds them down with a step function.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.union1d(sizes[2 * sizes <= capacity], [0, (capacity + 1) // 2])
    medium_start = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, side="right")
    num_large_items = len(lengths) - lengths_to_offsets(counts)[large_start]

    scalings = [(sizes, capacity)]
    for steps in range(1, _STEP_FUNCTIONS + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        scalings.append(
            (
                np.where(remainder == 0, sizes * steps, quotient * capacity),
                capacity * steps,
            )
        )
    bound = 0
    for scaled_sizes, bin_size in scalings:
        prefix_sums = lengths_to_offsets(scaled_sizes * counts)
        bound = max(
            bound,
            int(
                (
                    num_large_items
                    - (prefix_sums[medium_start] - prefix_sums[large_start]) // bin_size
                ).max()
            ),
        )
    return bound


def _retained_pieces(placements: DataFrame) -> DataFrame:
    """Return the pieces that are not repacked. A partition with a gap retains only full sequences, which is optimal."""
    sequence_count = expr(
        "if(partition_sequences > lower_bound, full_sequences, partition_sequences)"
    )
    return placements.filter("NOT exchanged").withColumns(
        {"partition_sequences": sequence_count, "lower_bound": sequence_count}
    )


def _repack_partition(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack one partition. Each sequence takes the id of its first item, and the partition that of a retained item."""
    partition = partition.sort_by("item")
    items = partition["item"].to_numpy()
    lengths = partition["length"].to_numpy()
    previous_bins = np.unique(partition["sequence_id"].to_numpy(), return_inverse=True)[
        1
    ]
    bins = min(best_fit_decreasing(lengths, capacity), previous_bins, key=np.max)

    order = np.lexsort((-lengths, bins))
    items = items[order]
    lengths = lengths[order]
    bins = bins[order]
    bin_bounds = lengths_to_offsets(np.bincount(bins))
    offsets = lengths_to_offsets(lengths)
    is_full = np.diff(offsets[bin_bounds]) == capacity
    bound = lower_bound(lengths, capacity)
    return pa.table(
        {
            "item": items,
            "length": lengths,
            "sequence_id": items[bin_bounds[bins]],
            "offset": offsets[:-1] - offsets[bin_bounds[bins]],
            "partition_id": np.full(len(items), items[np.argmax(is_full[bins])]),
            "partition_sequences": np.full(len(items), len(is_full)),
            "lower_bound": np.full(len(items), bound),
            "full_sequences": np.full(len(items), is_full.sum()),
            "exchanged": ~is_full[bins] & (len(is_full) > bound),
        }
    )
