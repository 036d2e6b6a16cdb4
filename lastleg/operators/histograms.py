"""Order statistics computed from value counts.

A fixed-point column has bounded cardinality: ``decimal(5,1)`` has under 200,000 distinct values. Its histogram
is thus a lossless summary of bounded size, which tasks build in parallel and merge by summing the counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``frequency`` of each non-null value of ``value_col`` per group."""
    return (
        df.where(f"{value_col} is not null")
        .groupBy(*keys, value_col)
        .agg(expr("count(*) as frequency"))
    )


def percentiles(
    counts: DataFrame, keys: Sequence[str], value_col: str, levels: Mapping[str, int]
) -> DataFrame:
    """Compute each group's number of ``observations`` and exact percentiles from its :func:`histogram`.

    ``levels`` maps output column names to percentile levels. Uses the nearest-rank method, without interpolation:
    the result is the smallest value whose cumulative frequency reaches that percentage of the group.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_df = counts.withColumns(
        {
            "reached": F.sum("frequency").over(group_window.orderBy(value_col)),
            "size": F.sum("frequency").over(group_window),
        }
    )
    return cumulative_df.groupBy(*keys).agg(
        expr("max(size) as observations"),
        *(
            expr(
                f"min(if(reached * 100 >= size * {level}, {value_col}, null)) as {name}"
            )
            for name, level in levels.items()
        ),
    )


def filter_outliers(
    counts: DataFrame, keys: Sequence[str], value_col: str, num_stddevs: int = 3
) -> DataFrame:
    """Sigma-clip each group: iteratively drop values more than ``num_stddevs`` standard deviations from the mean.

    ``counts`` is the :func:`histogram` of an integer column. Returns per group its ``observations``, the number
    of ``passes`` that removed values, and ``kept``, ``kept_sum``, ``kept_min`` and ``kept_max``. The iteration count
    is not known in advance, so the loop runs in one task per group, on its histogram with exact integer arithmetic.
    """

    def sigma_clip(pdf):
        values = pdf[value_col].to_numpy(dtype=object)
        frequency = pdf["frequency"].to_numpy(dtype=object)
        observations, passes = frequency.sum(), 0
        while True:
            count = frequency.sum()
            total = frequency @ values
            sum_squares = frequency @ values**2
            is_inlier = (count * values - total) ** 2 <= num_stddevs**2 * (
                count * sum_squares - total**2
            )
            if is_inlier.all():
                break
            values = values[is_inlier]
            frequency = frequency[is_inlier]
            passes = passes + 1
        return pdf[list(keys)][:1].assign(
            observations=observations,
            passes=passes,
            kept=count,
            kept_sum=total,
            kept_min=values.min(),
            kept_max=values.max(),
        )

    dtypes = dict(counts.dtypes)
    result_cols = ("observations", "passes", "kept", "kept_sum", "kept_min", "kept_max")
    schema = ", ".join(
        [
            *(f"{key} {dtypes[key]}" for key in keys),
            *(f"{name} bigint" for name in result_cols),
        ]
    )
    return counts.groupBy(*keys).applyInPandas(sigma_clip, schema)
