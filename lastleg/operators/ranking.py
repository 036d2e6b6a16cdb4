"""Running totals and ranks over tables that may be too large for one task.

A window sorts each of its partitions in a single task. That suits months and cities, but not partners, orders
or free text, whose cardinality grows with the data. These operators use a plain window only when the measured
``row_count`` is small. Otherwise the table is range-partitioned and each range is summed separately.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    desc,
    expr,
    from_json,
    lit,
    rank,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from lastleg.operators.joins import join_null_safe
from lastleg.operators.staging import broadcast_if_small, checkpoint

SINGLE_TASK_ROWS = 500_000

_SAMPLES_PER_RANGE = 50


def running_totals(
    df: DataFrame,
    order: Sequence[str],
    sums: Mapping[str, str],
    within: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add a column per entry in ``sums`` with the cumulative sum of its SQL expression, including the current row.

    Summing ``1`` gives the row number. ``order`` holds SQL expressions that are sorted ascending, nulls first, and
    must uniquely identify each row of a ``within`` group.
    """
    if _fits_one_task(row_count):
        return _with_window_sums(df, within, order, sums)

    checkpointed_df = checkpoint(df)
    num_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged_df = checkpointed_df.withColumn(
        "_range", _range_partition_id(checkpointed_df, [*within, *order], num_ranges)
    )
    partition_cols = ["_range", *within]
    subtotals = ranged_df.groupBy(*partition_cols).agg(
        *(expr(f"sum({sql}) as {name}") for name, sql in sums.items())
    )
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = subtotals.select(
        *partition_cols,
        *(F.sum(name).over(preceding_window).alias(f"_before_{name}") for name in sums),
    )

    partitioned_df = join_null_safe(
        ranged_df, broadcast_if_small(offsets), partition_cols
    ).repartitionById(num_ranges, "_range")
    return _with_window_sums(partitioned_df, partition_cols, order, sums).selectExpr(
        *df.columns,
        *(f"{name} + coalesce(_before_{name}, 0) as {name}" for name in sums),
    )


def rank_descending(
    df: DataFrame,
    value_col: str,
    within: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Rank rows by the non-null ``value_col`` in descending order. Tied rows get the same results.

    Adds ``rank``, 1 plus the number of rows with a greater value, and ``cumulative``, the sum of all values
    greater than or equal to the row's.
    """
    if _fits_one_task(row_count):
        window = Window.partitionBy(*within).orderBy(desc(value_col))
        return df.withColumns(
            {
                "rank": rank().over(window).cast("bigint"),
                "cumulative": F.sum(value_col).over(window),
            }
        )

    # Aggregate ties into one row first, so a very frequent value does not skew a range partition.
    value_counts = df.groupBy(*within, value_col).agg(expr("count(*) as _peers"))
    sums = {"_reached": "_peers", "cumulative": f"_peers * {value_col}"}
    ranked_df = running_totals(
        value_counts, [f"-{value_col}"], sums, within
    ).selectExpr(*within, value_col, "_reached - _peers + 1 as rank", "cumulative")
    return join_null_safe(df, broadcast_if_small(ranked_df), [*within, value_col])


def _fits_one_task(row_count: int | None) -> bool:
    return row_count is not None and row_count <= SINGLE_TASK_ROWS


def _range_partition_id(df: DataFrame, order: Sequence[str], num_ranges: int) -> Column:
    """Assign each row to one of ``num_ranges`` similarly sized ranges by binary search over sampled boundaries.

    With built-in range partitioning, Spark would not know that each range is co-located and would shuffle again
    for the window.
    """
    sort_key = struct(
        *(expr(sql).alias(f"by_{index}") for index, sql in enumerate(order))
    )
    sample = (
        df.select(sort_key.alias("key"))
        .orderBy(xxhash64("key"))
        .limit(num_ranges * _SAMPLES_PER_RANGE)
    )
    tiles = (
        sample.selectExpr("key", f"ntile({num_ranges}) over (order by key) as tile")
        .filter("tile > 1")
        .groupBy("tile")
    )
    (bounds_json,) = (
        tiles.agg(F.min("key").alias("key")).agg(to_json(collect_list("key"))).first()
    )
    bounds = sort_array(
        from_json(lit(bounds_json), ArrayType(sample.schema["key"].dataType))
    )
    steps = lit([1 << bit for bit in reversed(range(num_ranges.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            try_element_at(bounds, acc + step) <= sort_key, acc + step
        ).otherwise(acc),
    )


def _with_window_sums(
    df: DataFrame, within: Sequence[str], order: Sequence[str], sums: Mapping[str, str]
) -> DataFrame:
    cumulative_window = (
        Window.partitionBy(*within)
        .orderBy(*map(expr, order))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {
            name: expr(f"sum({sql})").over(cumulative_window)
            for name, sql in sums.items()
        }
    )
