"""Joins to lookup tables, fixed value lists and other aggregates.

Lookup tables have no broadcast hint. Spark broadcasts them if their size is within
``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles and splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lastleg.functions.text import to_sql_literals


def with_region(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add each row's ``region``; null if its city is not in the lookup table."""
    return df.join(cities.select("city", "region"), "city", "left")


def with_festival_flag(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``is_festival``: whether ``order_date`` is in the calendar. Calendar dates are deduplicated first."""
    festival_dates = calendar.selectExpr(
        "festival_date as order_date", "true as is_festival"
    ).distinct()
    return df.join(festival_dates, "order_date", "left").fillna({"is_festival": False})


def reindex_counts(counts: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Reindex to ``values``, adding a 1-based ``position``. Missing values count 0; unlisted ones are dropped."""
    domain = counts.sparkSession.sql(
        f"select bigint(pos + 1) as position, col as {key} from posexplode(array({to_sql_literals(values)}))"
    )
    return domain.join(counts, key, "left").fillna(0)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join using null-safe equality on the join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " and ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )
