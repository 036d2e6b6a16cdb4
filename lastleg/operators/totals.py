"""Additive aggregations over arbitrary grouping keys.

Every function accepts either order rows or pre-aggregated totals that still have the required keys. This lets one
report definition work on a table scan, an aggregation shared by many reports, or streaming state.

``month`` and ``order_hour`` can be used as keys and are derived when missing. All measures are declared;
Spark prunes those that a report does not use, and their source columns, from the plan.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lastleg.functions.measures import (
    ADDITIVE_MEASURES,
    IS_CANCELLED,
    IS_DELIVERED,
    MEASURED_COLUMNS,
)
from lastleg.functions.text import quote
from lastleg.functions.times import hour_of_day, month_key, period_start
from lastleg.operators.staging import checkpoint

GroupingSets = Mapping[str, Sequence[str]]
# Aggregates of the same orders, indexed by their grouping keys.
TotalsByKeys = Mapping[tuple[str, ...], DataFrame]
# Order rows, pre-aggregated totals, or totals already rolled up to the levels a job needs.
OrdersOrTotals = DataFrame | TotalsByKeys


def totals(df: DataFrame, *keys: str, extra: Sequence[Column] = ()) -> DataFrame:
    """Return one row per group with the additive measures and any ``extra`` named aggregates."""
    aggregated_df = (
        _with_derived_keys(df, keys)
        .groupBy(*keys)
        .agg(*_measure_aggregates(df), *extra)
    )
    return _with_month_label(aggregated_df, df, keys)


def totals_by_level(
    df: DataFrame, levels: GroupingSets, extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate over several grouping sets in one scan and one shuffle.

    The ``level`` column names each row's grouping set, which distinguishes a key that is not in the set from a key
    whose value is null.
    """
    keys = list(
        dict.fromkeys(key for level_keys in levels.values() for key in level_keys)
    )
    names_by_id = {
        _grouping_id(keys, level_keys): name for name, level_keys in levels.items()
    }
    if len(names_by_id) < len(levels):
        raise ValueError(f"levels must differ in their keys: {dict(levels)}")
    when_clauses = " ".join(
        f"when {grouping_id} then {quote(name)}"
        for grouping_id, name in names_by_id.items()
    )
    aggregated_df = (
        _with_derived_keys(df, keys)
        .groupingSets([list(level_keys) for level_keys in levels.values()], *keys)
        .agg(
            expr(f"case grouping_id() {when_clauses} end as level"),
            *_measure_aggregates(df),
            *extra,
        )
    )
    return _with_month_label(aggregated_df, df, keys)


def materialize_totals(
    source: OrdersOrTotals, levels: GroupingSets
) -> dict[str, DataFrame]:
    """Eagerly compute the totals for all ``levels`` in one pass, so that many reports can reuse them.

    Totals already aggregated to these levels by :func:`roll_up_totals` are used as is.
    """
    if isinstance(source, DataFrame):
        return split_levels(checkpoint(totals_by_level(source, levels)), levels)
    return {name: source[tuple(level_keys)] for name, level_keys in levels.items()}


def roll_up_totals(
    totals_df: DataFrame, levels: GroupingSets, job_levels: Iterable[GroupingSets]
) -> TotalsByKeys:
    """Eagerly roll up the output of :func:`totals_by_level` to the coarser levels of several jobs, in one pass.

    Each target level is aggregated once, even if jobs share it, from the first of ``levels`` that has all its keys.
    """
    targets = {
        ", ".join(keys): tuple(keys)
        for grouping_sets in job_levels
        for keys in grouping_sets.values()
    }
    by_source_df = totals_by_level(
        totals_df.withColumnRenamed("level", "source"),
        {name: ("source", *keys) for name, keys in targets.items()},
    )
    when_clauses = " ".join(
        f"when {quote(name)} then {quote(_find_level_with_keys(levels, keys))}"
        for name, keys in targets.items()
    )
    rollup_df = checkpoint(
        by_source_df.filter(f"source = case level {when_clauses} end").drop("source")
    )
    return {targets[name]: df for name, df in split_levels(rollup_df, targets).items()}


def split_levels(totals_df: DataFrame, levels: GroupingSets) -> dict[str, DataFrame]:
    """Split the output of :func:`totals_by_level` into one DataFrame per level, with only that level's keys."""
    keys = {key for level_keys in levels.values() for key in level_keys}
    return {
        name: totals_df.filter(f"level = {quote(name)}").drop(
            "level", *keys.difference(level_keys)
        )
        for name, level_keys in levels.items()
    }


def segment_totals(
    df: DataFrame, dimensions: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by each dimension separately, unpivoted into ``dimension`` and ``segment_value`` columns."""
    measure_columns = _measure_names(df) if _is_aggregated(df) else MEASURED_COLUMNS
    string_dimensions = [
        expr(f"string({dimension}) as {dimension}") for dimension in dimensions
    ]
    aggregated_df = (
        _with_derived_keys(df, by)
        .unpivot(
            list(dict.fromkeys([*by, *measure_columns])),
            string_dimensions,
            "dimension",
            "segment_value",
        )
        .groupBy(*by, "dimension", "segment_value")
        .agg(*_measure_aggregates(df))
    )
    return _with_month_label(aggregated_df, df, by)


def filter_delivered(df: DataFrame) -> DataFrame:
    """Return delivered orders or, for aggregated input, groups with at least one."""
    return df.filter("delivered_orders > 0" if _is_aggregated(df) else IS_DELIVERED)


def filter_cancelled(df: DataFrame) -> DataFrame:
    """Return cancelled orders or, for aggregated input, groups with at least one."""
    return df.filter("cancelled_orders > 0" if _is_aggregated(df) else IS_CANCELLED)


def _find_level_with_keys(levels: GroupingSets, keys: Sequence[str]) -> str:
    for name, level_keys in levels.items():
        if set(keys) <= set(level_keys):
            return name
    raise ValueError(f"none of the totals has all of the keys {keys}")


def _is_aggregated(df: DataFrame) -> bool:
    return "total_orders" in df.columns


def _measure_names(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name in ADDITIVE_MEASURES]


def _measure_aggregates(df: DataFrame) -> list[Column]:
    if _is_aggregated(df):
        aggregates = {name: f"sum({name})" for name in _measure_names(df)}
    else:
        aggregates = {
            name: measure.aggregate for name, measure in ADDITIVE_MEASURES.items()
        }
    return [
        expr(
            f"cast(coalesce({aggregate}, 0) as {ADDITIVE_MEASURES[name].sql_type}) as {name}"
        )
        for name, aggregate in aggregates.items()
    ]


def _is_key_missing(df: DataFrame, keys: Iterable[str], key: str) -> bool:
    return key in keys and key not in df.columns


def _with_derived_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    if _is_key_missing(df, keys, "order_hour"):
        df = df.withColumn("order_hour", hour_of_day())
    if _is_key_missing(df, keys, "month"):
        df = df.withColumn("month", period_start("month"))
    return df


def _with_month_label(
    aggregated_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Format a derived month key after aggregation, since formatting every order costs more than the scan."""
    return (
        aggregated_df.withColumn("month", month_key("month"))
        if _is_key_missing(source_df, keys, "month")
        else aggregated_df
    )


def _grouping_id(keys: Sequence[str], level_keys: Sequence[str]) -> int:
    return sum(
        1 << bit for bit, key in enumerate(reversed(keys)) if key not in level_keys
    )
