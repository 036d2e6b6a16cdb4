"""Per-column distribution drift between a new export and the stored orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lastleg.operators.joins import reindex_counts
from lastleg.operators.ranking import running_totals
from lastleg.operators.shaping import union_tables
from lastleg.operators.staging import broadcast_if_small, checkpoint_measured

TEXT_COLUMNS = (
    "city",
    "weather_conditions",
    "road_traffic_density",
    "type_of_order",
    "type_of_vehicle",
    "festival",
    "payment_type",
    "order_status",
    "cancellation_reason",
)
NUMERIC_COLUMNS = (
    "delivery_person_age",
    "delivery_person_rating",
    "vehicle_condition",
    "multiple_deliveries",
    "distance_km",
    "order_value_inr",
    "delivery_time_min",
)
COMPARED_COLUMNS = (*TEXT_COLUMNS, *NUMERIC_COLUMNS)

_HAS_VALUE = "(text is not null or number is not null)"


def column_drift(
    stored_df: DataFrame,
    new_df: DataFrame,
    text_cols: Sequence[str] = TEXT_COLUMNS,
    numeric_cols: Sequence[str] = NUMERIC_COLUMNS,
) -> DataFrame:
    """Return each column's ``drift`` and its non-missing and missing counts per input, even if the inputs are empty.

    Nulls and empty strings count as missing. ``drift`` ranges from 0 to 1 and compares non-missing values, using
    total variation distance for ``text_cols`` and the Kolmogorov-Smirnov statistic for ``numeric_cols``. It is null
    if either input has no such values. ``new_outside`` counts new values that are unseen strings or numbers outside
    the stored range.

    Each input is scanned once to compute exact value counts. Free text and amounts can have high cardinality, so a
    column's counts are only processed in a single task when their measured size is small.
    """
    counts, stats = checkpoint_measured(
        _value_counts(stored_df, new_df, text_cols, numeric_cols),
        numbers="count(number)",
    )
    column_totals = counts.groupBy("column_name").agg(
        *(
            expr(f"sum(if({condition}, {source}, 0)) as {source}_{state}")
            for source in ("stored", "new")
            for state, condition in (
                ("filled", _HAS_VALUE),
                ("missing", f"not {_HAS_VALUE}"),
            )
        )
    )
    column_totals = broadcast_if_small(
        reindex_counts(column_totals, "column_name", [*text_cols, *numeric_cols]).drop(
            "position"
        )
    )

    # Text columns are compared by relative frequency (PMF), numeric columns by cumulative frequency (CDF).
    mass_cols = {"stored_mass": "stored", "new_mass": "new"}
    text_counts = counts.filter("text is not null").withColumns(
        {name: col(source) for name, source in mass_cols.items()}
    )
    cumulative_counts = running_totals(
        counts.filter("number is not null"),
        ["number"],
        mass_cols,
        ["column_name"],
        stats["numbers"],
    )
    abs_diff_expr = (
        "abs(try_divide(stored_mass, stored_filled) - try_divide(new_mass, new_filled))"
    )
    distances = (
        union_tables([text_counts, cumulative_counts])
        .join(column_totals, "column_name")
        .groupBy("column_name")
        .agg(
            expr(
                "sum(if(stored = 0 and stored_mass in (0, stored_filled), new, 0)) as new_outside"
            ),
            expr(
                f"if(count(text) > 0, sum({abs_diff_expr}) / 2, max({abs_diff_expr})) as drift"
            ),
        )
    )
    return column_totals.join(distances, "column_name", "left").fillna(
        {"new_outside": 0}
    )


def _value_counts(
    stored_df: DataFrame,
    new_df: DataFrame,
    text_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Count the ``stored`` and ``new`` rows for each ``text`` or ``number`` value in each column."""
    stack_args = [
        *(f"'{name}', nullif({name}, ''), null" for name in text_cols),
        *(f"'{name}', null, double({name})" for name in numeric_cols),
    ]
    unpivot_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) as (column_name, text, number)"
    unpivoted = stored_df.selectExpr("false as is_new", unpivot_expr).union(
        new_df.selectExpr("true as is_new", unpivot_expr)
    )
    return unpivoted.groupBy("column_name", "text", "number").agg(
        expr("count_if(not is_new) as stored"), expr("count_if(is_new) as new")
    )
