"""Estimate each partner's delivery time, controlling for delivery conditions.

Delivery time is modelled as a condition effect plus a partner effect, fitted by least squares with a ridge
penalty on the partner effects. Given the condition effects, a partner's effect is the shrunken mean of their
residuals. This leaves a linear system in the condition effects alone, solved by the conjugate gradient method.

Both sets of effects stay in DataFrames. Orders are aggregated to one row per partner and condition, which limits
skew: a shared account has at most one row per condition. The rows stay partitioned by partner across iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lastleg.operators.shaping import union_tables
from lastleg.operators.staging import (
    broadcast_within_limit,
    checkpoint,
    checkpoint_measured,
)
from lastleg.operators.totals import filter_delivered, totals

CONDITION_KEYS = (
    "road_traffic_density",
    "weather_conditions",
    "multiple_deliveries",
    "floor(distance_km)",
)

_PARTNER_COLUMN = "delivery_person_id"
_CONDITION_ROW_BYTES = 48
_MIN_PAIRS_PER_TASK = 50_000
_RESIDUAL_MINUTES = "minutes - orders * effect"


def partner_adjusted_times(
    orders: DataFrame,
    shrinkage: float = 15,
    tolerance: float = 1e-8,
    max_iterations: int = 500,
) -> DataFrame:
    """Return each partner's mean delivery time and adjusted time (the overall mean plus the partner effect).

    ``shrinkage`` is a pseudo-count of average deliveries added to every partner. The fit converges when the
    mean residual of every condition is within ``tolerance`` minutes of zero.
    """
    pairs = _repartition_by_partner(_aggregate_partner_conditions(orders)).persist()
    try:
        condition_means = pairs.groupBy("condition").agg(
            expr("sum(orders) as size"), expr("sum(minutes) / sum(orders) as effect")
        )
        condition_means, metrics = checkpoint_measured(
            condition_means,
            mean="coalesce(try_divide(sum(effect * size), sum(size)), 0)",
        )
        solver = _EffectsSolver(pairs, shrinkage, metrics["row_count"])
        condition_effects = solver.solve(condition_means, tolerance, max_iterations)
        partner_effect = f"sum(unexplained) / (sum(orders) + {shrinkage}D)"
        return checkpoint(
            solver.unexplained(condition_effects, _RESIDUAL_MINUTES)
            .groupBy(_PARTNER_COLUMN)
            .agg(
                expr("sum(orders) as timed_orders"),
                expr("sum(minutes) / sum(orders) as avg_delivery_time_min"),
                expr(f"{metrics['mean']}D + {partner_effect} as adjusted_time_min"),
            )
        )
    finally:
        pairs.unpersist()


def _aggregate_partner_conditions(orders: DataFrame) -> DataFrame:
    """Aggregate timed deliveries into ``orders`` and ``minutes`` per partner and ``condition`` (a 64-bit hash key)."""
    # xxhash64 skips nulls, so hash a null indicator for each key as well.
    condition_expr = f"xxhash64({', '.join(f'{key}, {key} is null' for key in CONDITION_KEYS)}) as condition"
    timed_orders = (
        filter_delivered(orders)
        .filter("delivery_time_min is not null")
        .selectExpr("*", condition_expr)
    )
    return totals(timed_orders, _PARTNER_COLUMN, "condition").selectExpr(
        _PARTNER_COLUMN,
        "condition",
        "timed_orders as orders",
        "double(delivery_minutes) as minutes",
    )


def _repartition_by_partner(pairs: DataFrame) -> DataFrame:
    """Repartition and sort by partner. Spark does not coalesce cached partitions, so their count is set explicitly."""
    pairs, metrics = checkpoint_measured(pairs)
    max_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        max_partitions, 1 + metrics["row_count"] // _MIN_PAIRS_PER_TASK
    )
    return pairs.repartition(num_partitions, _PARTNER_COLUMN).sortWithinPartitions(
        _PARTNER_COLUMN
    )


class _EffectsSolver:
    """Solves the linear system for the condition effects."""

    def __init__(self, pairs: DataFrame, shrinkage: float, condition_count: int):
        self._pairs = pairs
        self._shrinkage = shrinkage
        self._condition_bytes = condition_count * _CONDITION_ROW_BYTES

    def unexplained(self, conditions: DataFrame, minutes_expr: str) -> DataFrame:
        """Join the partner-condition pairs to ``conditions`` and add ``minutes_expr`` as the ``unexplained`` column."""
        lookup = broadcast_within_limit(conditions, self._condition_bytes)
        return self._pairs.join(lookup, "condition").selectExpr(
            *self._pairs.columns, f"{minutes_expr} as unexplained"
        )

    def solve(
        self, initial_effects: DataFrame, tolerance: float, max_iterations: int
    ) -> DataFrame:
        """Update each condition's ``effect`` until convergence.

        Uses the Chronopoulos-Gear variant of preconditioned conjugate gradients, which computes all inner
        products together and therefore needs only one pass per iteration.
        """
        state = checkpoint(
            self._with_remainder(initial_effects, _RESIDUAL_MINUTES)
        ).selectExpr(
            "condition",
            "size",
            "effect",
            "remainder as residual",
            "0D as direction",
            "0D as response",
        )
        prev_norm = prev_alpha = float("inf")
        for _ in range(max_iterations):
            state, metrics = checkpoint_measured(
                self._with_remainder(state, "orders * residual / size"),
                norm="sum(residual * residual / size)",
                curvature="sum(remainder * residual / size)",
                misfit="coalesce(max(abs(residual / size)), 0)",
            )
            if metrics["misfit"] <= tolerance:
                return state
            beta = metrics["norm"] / prev_norm
            alpha = metrics["norm"] / (
                metrics["curvature"] - beta * metrics["norm"] / prev_alpha
            )
            direction = f"residual / size + {beta}D * direction"
            response = f"remainder + {beta}D * response"
            state = state.selectExpr(
                "condition",
                "size",
                f"effect + {alpha}D * ({direction}) as effect",
                f"residual - {alpha}D * ({response}) as residual",
                f"{direction} as direction",
                f"{response} as response",
            )
            prev_norm, prev_alpha = metrics["norm"], alpha
        raise RuntimeError(
            f"partner effects did not converge within {max_iterations} iterations"
        )

    def _with_remainder(self, conditions: DataFrame, minutes_expr: str) -> DataFrame:
        """Add ``remainder``: the sum of ``minutes_expr`` per condition, after subtracting the partner effects."""
        window = f"over (partition by {_PARTNER_COLUMN})"
        explained = f"orders * sum(unexplained) {window} / (sum(orders) {window} + {self._shrinkage}D)"
        residuals = self.unexplained(conditions, minutes_expr).selectExpr(
            "condition", f"unexplained - {explained} as remainder"
        )
        combined = union_tables([conditions, residuals])
        return combined.groupBy("condition").agg(
            *(expr(f"sum({name}) as {name}") for name in combined.columns[1:])
        )
