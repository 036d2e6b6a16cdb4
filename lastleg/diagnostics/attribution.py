"""Attribute the gap between each city and the network to the city's operating conditions.

Each condition's effect is its Shapley value, so correlated conditions share the attribution and their order does not
matter. Orders are scanned once and aggregated by city and combination of conditions; later steps use those aggregates.
"""

from collections.abc import Mapping
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit

from lastleg.operators.totals import totals

# Maps each output effect column to its source column in the orders table.
EFFECTS = {
    "traffic_effect": "road_traffic_density",
    "weather_effect": "weather_conditions",
    "festival_effect": "festival",
    "load_effect": "multiple_deliveries",
}

_UNPIVOT_MEASURES_SQL = """stack(2,
    'cancellation_rate_pct', total_orders, cast(100 * cancelled_orders as decimal(22,1)),
    'delivery_time_min', timed_orders, cast(delivery_minutes as decimal(22,1))
) as (measure, orders, amount)"""


def city_gap_attribution(
    orders: DataFrame, effects: Mapping[str, str] = EFFECTS
) -> DataFrame:
    """Decompose each city's gap to the network in cancellation rate and mean delivery time into ``effects``.

    For a subset of conditions, an order's expected value is the network mean over all orders that match it on those
    conditions, with null treated as a regular value. An effect is the change in the city's expected value from adding
    its condition, averaged over all permutations of the conditions. ``unexplained`` is the residual with every
    condition included, so the components sum to ``city_value - network_value``. Cities with no recorded delivery
    times have no delivery time row.
    """
    conditions = list(effects.values())
    full_mask = 2 ** len(conditions) - 1
    city_totals = (
        totals(orders, "city", *conditions)
        .selectExpr("city", *conditions, _UNPIVOT_MEASURES_SQL)
        .filter("orders > 0")
    )

    # ``known`` is a bitmask: bit i is set when condition i is in the subset.
    masked_cols = {
        name: expr(f"if(getbit(known, {bit}) = 1, {name}, null)")
        for bit, name in enumerate(conditions)
    }
    peer_keys = ("measure", "known", *conditions)
    peer_window = Window.partitionBy(*peer_keys)
    with_peer_mean = (
        city_totals.withColumn("known", expr(f"explode(sequence(0, {full_mask}))"))
        .withColumns(masked_cols)
        .groupBy("city", *peer_keys)
        .agg(expr("sum(orders) as orders"), expr("sum(amount) as amount"))
        .withColumn(
            "peer_mean",
            F.sum("amount").over(peer_window).cast("double")
            / F.sum("orders").over(peer_window),
        )
    )
    expected_values = with_peer_mean.groupBy("city", "measure", "known").agg(
        expr("sum(orders) as used_orders"),
        expr("double(sum(amount)) / sum(orders) as actual"),
        expr("sum(orders * peer_mean) / sum(orders) as expected"),
    )
    return expected_values.groupBy("city", "measure").agg(
        expr("max(used_orders) as used_orders"),
        expr("max(actual) as city_value"),
        expr("max(if(known = 0, expected, null)) as network_value"),
        *(
            F.sum(_shapley_weight(bit, len(effects)) * col("expected")).alias(name)
            for bit, name in enumerate(effects)
        ),
        expr(f"max(if(known = {full_mask}, actual - expected, null)) as unexplained"),
    )


def _shapley_weight(bit: int, num_conditions: int) -> Column:
    """Return the Shapley weight of subset ``known`` for condition ``bit``, negated if the subset excludes it."""

    def subset_weight(mask: int) -> float:
        num_others = (mask & ~(1 << bit)).bit_count()
        return (1 if mask >> bit & 1 else -1) / (
            num_conditions * comb(num_conditions - 1, num_others)
        )

    return get(
        lit([subset_weight(mask) for mask in range(2**num_conditions)]), col("known")
    )
