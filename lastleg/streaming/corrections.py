"""Incrementally maintained cancellation breakdown that handles out-of-order corrections and deletions."""

import json
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lastleg.functions.measures import IS_CANCELLED, cancellation_rate
from lastleg.operators.totals import segment_totals, totals
from lastleg.reports.root_cause import SEGMENT_DIMENSIONS
from lastleg.sources.stored import MicroBatch
from lastleg.sources.versions import publish_if_absent
from lastleg.streaming.sinks import MergeOnReadTable, start

# Orders are hashed into shared state buckets, so that the initial load does not need one Python call per order.
_ORDERS_PER_STATE_BUCKET = 256
_MIN_STATE_BUCKETS = 256


def stream_segment_corrections(
    orders_df: DataFrame,
    changes_df: DataFrame,
    location: str,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
    every: str | None = None,
) -> StreamingQuery:
    """Publish the segment breakdown of ``orders_df``, then update it from the ``changes_df`` stream.

    The state store holds the latest version of each order. A newer change retracts that version and adds its own;
    stale and duplicate changes are ignored. ``orders_df`` is read only on the first run, to seed the state, so the
    cost of a later micro-batch is proportional to its size.
    """
    spark = orders_df.sparkSession
    cell_sql = f"to_json(array({', '.join(f'string({expr})' for expr in (IS_CANCELLED, *dimensions))}))"
    # Initial orders get the minimum change_id, so any change supersedes them. Deleted orders get an empty cell.
    initial_df = orders_df.selectExpr(
        "order_id", f"{-(2**63)}L as change_id", f"{cell_sql} as cell"
    )
    updates_df = changes_df.selectExpr(
        "order_id", "change_id", f"if(is_deleted, '', {cell_sql}) as cell"
    )

    seed_folder = publish_if_absent(spark, f"{location}/seed", lambda: initial_df)
    num_buckets = max(
        spark.read.parquet(seed_folder).count() // _ORDERS_PER_STATE_BUCKET,
        _MIN_STATE_BUCKETS,
    )
    versions_df = (
        spark.readStream.schema(initial_df.schema)
        .parquet(seed_folder)
        .unionByName(_deduplicate_within_partitions(updates_df))
    )
    breakdown_table = MergeOnReadTable(spark, f"{location}/current", _with_rates)

    def apply_deltas(deltas_df: DataFrame, batch: MicroBatch) -> None:
        counts_df = deltas_df.selectExpr(
            "from_json(cell, 'array<string>') as cell", "orders"
        ).selectExpr(
            *(f"cell[{index}] as {name}" for index, name in enumerate(dimensions, 1)),
            "orders as total_orders",
            "if(boolean(cell[0]), orders, 0) as cancelled_orders",
        )
        breakdown_table.add(
            segment_totals(counts_df, dimensions).select("*", cancellation_rate()),
            batch,
        )

    return start(
        _compute_count_deltas(versions_df, num_buckets),
        "corrections",
        location,
        apply_deltas,
        "append",
        every,
    )


def _deduplicate_within_partitions(versions_df: DataFrame) -> DataFrame:
    """Keep the latest version of each order per Arrow batch, so that a hot key cannot skew the shuffle."""

    def keep_latest_versions(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            pdf.sort_values("change_id").drop_duplicates("order_id", keep="last")
            for pdf in pdfs
        )

    return versions_df.mapInPandas(keep_latest_versions, versions_df.schema)


def _compute_count_deltas(versions_df: DataFrame, num_buckets: int) -> DataFrame:
    """Compute the change in the ``orders`` count of each ``cell`` for every micro-batch."""

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest_versions = json.loads(state.get[0]) if state.exists else {}
        deltas = Counter()
        for pdf in pdfs:
            for order_id, change_id, cell in zip(
                pdf.order_id, pdf.change_id.tolist(), pdf.cell
            ):
                prev_change_id, prev_cell = latest_versions.get(order_id, (None, ""))
                if prev_change_id is None or change_id > prev_change_id:
                    latest_versions[order_id] = (change_id, cell)
                    deltas[prev_cell] -= 1
                    deltas[cell] += 1
        if deltas:
            state.update((json.dumps(latest_versions),))
        yield pd.DataFrame(
            [cell_delta for cell_delta in deltas.items() if all(cell_delta)],
            columns=["cell", "orders"],
        )

    grouped = versions_df.withColumn(
        "entry", pmod(xxhash64("order_id"), lit(num_buckets))
    ).groupBy("entry")
    return grouped.applyInPandasWithState(
        update_state,
        "cell string, orders bigint",
        "versions string",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _with_rates(counts: DataFrame) -> DataFrame:
    return (
        totals(counts, "dimension", "segment_value")
        .where("total_orders > 0")
        .select("*", cancellation_rate())
    )
