"""Running scorecards and work shifts for all delivery partners."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from lastleg.functions.times import (
    is_clock_time,
    to_local_timestamp,
    to_epoch_seconds,
    time_slot_index,
)
from lastleg.operators.keys import last_per_key
from lastleg.operators.totals import totals
from lastleg.reports.kpi import top_partners_by_deliveries, partner_scorecards
from lastleg.sources.stored import MicroBatch
from lastleg.streaming.repeats import deduplicate_order_stream
from lastleg.streaming.sinks import MergeOnReadTable, start

SHIFT_GAP_SECONDS = 120 * 60

_PARTNER_KEY = "delivery_person_id"
_FOLD_EVERY = 16
_SHIFT_MEASURES = ("total_orders", "cancelled_orders", "revenue_inr")


def keep_scorecards(
    orders: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the scorecard of each partner with a new delivery. The input stream must have no duplicate orders."""

    def upsert(updates_df: DataFrame, batch: MicroBatch) -> None:
        _scorecards_table(updates_df.sparkSession, location).add(
            updates_df.selectExpr("*", f"{batch.number}L as batch"), batch
        )

    return start(
        partner_scorecards(orders), "scorecards", location, upsert, "update", every
    )


def read_scorecards(
    spark: SparkSession, location: str, min_orders: int = 15, top_n: int = 10
) -> DataFrame:
    """Return all scorecards, with ``leaderboard_position`` set for the ``top_n`` partners."""
    scorecards_df = _scorecards_table(spark, location).read().drop("batch")
    leaderboard_df = top_partners_by_deliveries(
        scorecards_df, min_orders, top_n
    ).selectExpr(
        _PARTNER_KEY,
        f"row_number() over (order by delivered_orders desc, {_PARTNER_KEY}) as leaderboard_position",
    )
    return scorecards_df.join(leaderboard_df, _PARTNER_KEY, "left")


def track_shifts(
    feed: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate partner activity by time slot for :func:`read_shifts`. Orders with invalid times are dropped.

    Session windows would send all orders of a shared account to one task and require a watermark. Instead, orders
    are bucketed into fixed slots as long as the inactivity gap that ends a shift. A partner's orders in one slot
    always belong to the same shift, so only each slot's first and last order time and its totals are stored.
    """

    def write_batch(new_orders_df: DataFrame, batch: MicroBatch) -> None:
        bucketed_df = new_orders_df.selectExpr(
            "*",
            f"{time_slot_index('placed', SHIFT_GAP_SECONDS)} as slot",
            "placed as first_second",
            "placed as last_second",
        )
        _slots_table(new_orders_df.sparkSession, location).add(
            _aggregate_spans(bucketed_df, "slot"), batch
        )

    timestamped_df = feed.filter(is_clock_time("order_time")).withColumn(
        "placed", to_epoch_seconds()
    )
    return start(
        deduplicate_order_stream(timestamped_df, _PARTNER_KEY, "placed"),
        "shifts",
        location,
        write_batch,
        "update",
        every,
    )


def read_shifts(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per partner shift. A gap of more than two hours between orders starts a new shift."""
    window_clause = f"over (partition by {_PARTNER_KEY} order by slot)"
    sessionized_df = (
        _slots_table(spark, location)
        .read()
        .selectExpr("*", f"first_second - lag(last_second) {window_clause} as pause")
        .selectExpr(
            "*", f"sum(if(pause > {SHIFT_GAP_SECONDS}, 1, 0)) {window_clause} as shift"
        )
    )
    return _aggregate_spans(sessionized_df, "shift").select(
        _PARTNER_KEY,
        to_local_timestamp("first_second").alias("shift_start"),
        to_local_timestamp("last_second").alias("last_order_at"),
        *_SHIFT_MEASURES,
    )


def _scorecards_table(spark: SparkSession, location: str) -> MergeOnReadTable:
    get_latest_records = partial(last_per_key, key=_PARTNER_KEY, order=["batch"])
    return MergeOnReadTable(
        spark, f"{location}/scorecards", get_latest_records, _FOLD_EVERY
    )


def _slots_table(spark: SparkSession, location: str) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark, f"{location}/slots", partial(_aggregate_spans, span="slot"), _FOLD_EVERY
    )


def _aggregate_spans(rows: DataFrame, span: str) -> DataFrame:
    time_bounds = [
        expr("min(first_second) as first_second"),
        expr("max(last_second) as last_second"),
    ]
    return totals(rows, _PARTNER_KEY, span, extra=time_bounds).selectExpr(
        _PARTNER_KEY, span, "first_second", "last_second", *_SHIFT_MEASURES
    )
