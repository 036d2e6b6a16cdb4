"""Data profiling: duplicate keys, column statistics and categorical value counts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trim

from lastleg.functions.numbers import percent
from lastleg.functions.text import ascii_lower, blank_to_null, quote, to_sql_literals
from lastleg.operators.ranking import running_totals
from lastleg.operators.staging import checkpoint_measured
from lastleg.operators.totals import totals
from lastleg.schema import ORDER_COLUMNS, ORDER_FIELDS

CATEGORY_COLUMNS = ("city", *(field.name for field in ORDER_FIELDS if field.listed))


def profile_duplicate_keys(
    raw_df: DataFrame, key: str = "order_id", position_col: str = "row_id"
) -> DataFrame:
    """Return keys that occur more than once after trimming. ``distinct_versions`` is 1 for exact duplicates."""
    versions = (
        raw_df.withColumn(key, trim(key))
        .filter(f"{key} != ''")
        .groupBy(*(name for name in raw_df.columns if name != position_col))
        .agg(
            expr("count(*) as copies"),
            expr(f"min({position_col}) as low"),
            expr(f"max({position_col}) as high"),
        )
    )
    return (
        versions.groupBy(key)
        .agg(
            expr("sum(copies) as occurrences"),
            expr("count(*) as distinct_versions"),
            expr(f"min(low) as first_{position_col}"),
            expr(f"max(high) as last_{position_col}"),
        )
        .filter("occurrences > 1")
    )


def column_profile(
    raw_df: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Profile each string column after trimming: blank count, exact distinct count, maximum length and mode."""
    profiles = (
        _value_frequencies(raw_df, columns, blank_to_null)
        .groupBy("column_name")
        .agg(
            expr("sum(frequency) filter (where value is not null) as filled"),
            expr("sum(frequency) filter (where value is null) as blank"),
            expr("count(value) as different"),
            expr("bigint(max(length(value))) as max_length"),
            expr(
                "min(struct(-frequency as rarity, value)) filter (where value is not null) as top"
            ),
        )
    )
    column_names_df = raw_df.sparkSession.sql(
        f"select explode(array({to_sql_literals(columns)})) as column_name"
    )
    return column_names_df.join(profiles, "column_name", "left").selectExpr(
        "column_name",
        "coalesce(filled, 0) as filled_values",
        "coalesce(blank, 0) as blank_values",
        "coalesce(different, 0) as distinct_values",
        "max_length",
        "top.value as top_value",
        "-top.rarity as top_value_count",
    )


def value_counts(
    orders: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return each column's non-null values with their count, percentage, and rank by value and by frequency."""
    counts, stats = checkpoint_measured(
        _value_frequencies(orders, columns, "string({})".format).filter(
            "value is not null"
        ),
        **{
            name: f"sum(if(column_name = {quote(name)}, frequency, 0))"
            for name in columns
        },
    )
    for name, order_by in (
        ("sorted_position", ["value"]),
        ("frequency_position", ["-frequency", "value"]),
    ):
        counts = running_totals(
            counts, order_by, {name: "1"}, ["column_name"], stats["row_count"]
        )
    non_null_count_cases = " ".join(
        f"when {quote(name)} then {stats[name] or 0}" for name in columns
    )
    return counts.select(
        "column_name",
        "value",
        expr("frequency as orders"),
        percent("frequency", f"case column_name {non_null_count_cases} end", 2).alias(
            "share_pct"
        ),
        "sorted_position",
        "frequency_position",
    )


def city_coverage(orders: DataFrame, cities: DataFrame) -> DataFrame:
    """Report whether each city appears in the orders, the lookup table or both.

    For a city missing from the lookup, ``likely_city`` is the entry that matches ignoring case and surrounding spaces.
    """
    normalized_city = expr(ascii_lower("trim(city)"))
    suggested_matches = cities.groupBy(normalized_city.alias("spelling")).agg(
        expr("min(city) as likely_city")
    )
    coverage_expr = "case when listed is null then 'not_in_lookup' when total_orders > 0 then 'matched' else 'no_orders' end"
    return (
        totals(orders, "city")
        .join(cities.selectExpr("city", "true as listed"), "city", "full")
        .withColumn("spelling", normalized_city)
        .join(suggested_matches, "spelling", "left")
        .selectExpr(
            "city",
            f"{coverage_expr} as coverage",
            "coalesce(total_orders, 0) as total_orders",
            "coalesce(revenue_inr, 0) as revenue_inr",
            "if(listed is null, likely_city, null) as likely_city",
        )
    )


def _value_frequencies(
    df: DataFrame, columns: Sequence[str], to_string_expr: Callable[[str], str]
) -> DataFrame:
    string_df = df.selectExpr(
        *(f"{to_string_expr(name)} as {name}" for name in columns)
    )
    unpivoted = string_df.unpivot([], None, "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(expr("count(*) as frequency"))
