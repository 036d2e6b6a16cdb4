"""Time interval overlaps, computed with a sweep line over the endpoints instead of a self-join.

An interval has integer ``start_second`` and ``end_second`` columns with the start before the end. Intervals are
half-open (start inclusive, end exclusive), so adjacent intervals do not overlap.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lastleg.functions.times import SECONDS_PER_DAY, time_slot_index
from lastleg.operators.ranking import running_totals


def count_overlaps(intervals: DataFrame, key: str, identifier: str) -> DataFrame:
    """Replace each interval's bounds with ``overlap_count``, the number of others it overlaps with the same ``key``.

    This is the number of intervals that start before it ends, minus those that have ended by its start, minus one
    for itself. Both counts are running totals over all start and end events, with ends sorted first on ties. They
    need no partitioning by key, because every preceding key contributes as many starts as ends. A hot key can
    therefore be spread across multiple tasks.
    """
    passthrough_cols = [
        name for name in intervals.columns if name not in ("start_second", "end_second")
    ]
    events = intervals.selectExpr(
        *passthrough_cols,
        "stack(2, start_second, 1, end_second, 0) as (instant, is_start)",
    )
    cumulative_df = running_totals(
        events,
        [key, "instant", "is_start", identifier],
        {"started": "is_start", "ended": "1 - is_start"},
    )
    return cumulative_df.groupBy(*passthrough_cols).agg(
        expr("sum(if(is_start = 1, -ended, started)) - 1 as overlap_count")
    )


def daily_peak_concurrency(intervals: DataFrame, key: str) -> DataFrame:
    """Compute peak concurrency, measured at interval starts, for each ``key`` and ``day`` with at least one start.

    Returns ``starts``, ``peak`` and ``peak_second``, the earliest start that reaches the peak. Intervals are
    split at midnight, which makes days independent, and events are aggregated per second before the sweep, so a
    window partition holds at most one row per second of the day.
    """
    first_day = time_slot_index("start_second", SECONDS_PER_DAY)
    last_day = time_slot_index("end_second - 1", SECONDS_PER_DAY)
    daily_intervals = intervals.selectExpr(
        key,
        "start_second",
        "end_second",
        f"posexplode(sequence({first_day}, {last_day})) as (piece, day)",
    )
    start_event = f"greatest(start_second, day * {SECONDS_PER_DAY}), 1, int(piece = 0)"
    end_event = f"least(end_second, (day + 1) * {SECONDS_PER_DAY}), -1, 0"
    deltas_df = (
        daily_intervals.selectExpr(
            key,
            "day",
            f"stack(2, {start_event}, {end_event}) as (instant, change, starts)",
        )
        .groupBy(key, "day", "instant")
        .agg(expr("sum(change) as change"), expr("sum(starts) as starts"))
    )
    cumulative_window = (
        Window.partitionBy(key, "day")
        .orderBy("instant")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        deltas_df.withColumn("open", F.sum("change").over(cumulative_window))
        .filter("starts > 0")
        .groupBy(key, "day")
        .agg(
            expr("sum(starts) as starts"),
            expr("max(open) as peak"),
            expr("max_by(instant, struct(open, -instant)) as peak_second"),
        )
        .withColumn("day", expr("date_from_unix_date(int(day))"))
    )
