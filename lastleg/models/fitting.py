"""Estimate the coefficients of the manually configured rules from order data.

A single aggregation reduces the orders to sufficient statistics for a few dozen combinations of terms.
Fitting on those rows gives the same optimum as fitting on the orders, so only one scan is needed.
"""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lastleg.functions.text import to_sql_literals
from lastleg.operators.totals import filter_delivered, totals
from lastleg.schema import TRAFFIC_LEVELS, WEATHER_CONDITIONS

# Indicator terms and their SQL predicates. Low traffic and sunny weather are the reference levels.
TIME_TERMS = {
    **{
        f"traffic_{level.lower()}": f"road_traffic_density = '{level}'"
        for level in TRAFFIC_LEVELS[1:]
    },
    **{
        f"weather_{weather.lower()}": f"weather_conditions = '{weather}'"
        for weather in WEATHER_CONDITIONS[1:]
    },
    "festival_yes": "festival = 'Yes'",
}
RISK_TERMS = {
    "base": "true",
    "traffic_high": "road_traffic_density = 'High'",
    "traffic_jam": "road_traffic_density = 'Jam'",
    "weather_fog": "weather_conditions = 'Fog'",
    "weather_storm": "weather_conditions in ('Stormy', 'Sandstorms')",
    "festival_yes": "festival = 'Yes'",
    "multiple_2_plus": "multiple_deliveries >= 2",
}

_NUMERIC_TIME_TERMS = ("base", "distance_km", "multiple_deliveries")
_MAX_NEWTON_STEPS = 100


def fit_delivery_time_rules(orders: DataFrame) -> DataFrame:
    """Fit the coefficient, in minutes, of each term in the delivery time rule using ordinary least squares."""
    variables = (*_NUMERIC_TIME_TERMS, "delivery_time_min")
    training_df = (
        filter_delivered(orders)
        .filter(" and ".join(f"{name} is not null" for name in variables[1:]))
        .filter(f"road_traffic_density in ({to_sql_literals(TRAFFIC_LEVELS)})")
        .filter(f"weather_conditions in ({to_sql_literals(WEATHER_CONDITIONS)})")
        .selectExpr(
            *_indicator_exprs(TIME_TERMS),
            "1D as base",
            *(f"double({name}) as {name}" for name in variables[1:]),
        )
    )
    cross_products = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(variables, 2)
    )
    groups = (
        training_df.groupBy(*TIME_TERMS)
        .agg(expr(f"array({cross_products}) as products"))
        .collect()
    )

    # Within a group, each indicator equals either the intercept (base) or zero. The target variable comes last.
    terms = [*_NUMERIC_TIME_TERMS, *TIME_TERMS]
    identity = np.eye(len(variables))
    gram = np.zeros((len(terms) + 1, len(terms) + 1))
    for group in groups:
        expansion = np.vstack(
            [
                identity[:-1],
                *(identity[0] * group[term] for term in TIME_TERMS),
                identity[-1],
            ]
        )
        gram += (
            expansion
            @ _to_symmetric_matrix(group.products, len(variables))
            @ expansion.T
        )
    coefficients = _solve_normal_equations(gram[:-1, :-1], gram[:-1, -1])
    result = {
        "term": terms,
        "minutes": coefficients,
        "training_orders": [round(gram[0, 0])] * len(terms),
    }
    return orders.sparkSession.createDataFrame(pa.table(result))


def fit_cancellation_odds(orders: DataFrame) -> DataFrame:
    """Fit the odds ratio of each term in the risk rule using logistic regression, controlling for the other terms.

    Terms that match no orders get a null odds ratio.
    """
    group_totals = totals(
        orders.selectExpr("*", *_indicator_exprs(RISK_TERMS)), *RISK_TERMS
    )
    rows = group_totals.selectExpr(
        *RISK_TERMS, "total_orders", "cancelled_orders"
    ).collect()
    matrix = np.array(rows, dtype=np.int64).reshape(-1, len(RISK_TERMS) + 2)
    design = matrix[:, :-2]
    trials = matrix[:, -2]
    events = matrix[:, -1]

    orders_with_term = trials @ design
    odds_ratios = pa.array(
        np.exp(_fit_logistic_regression(design, trials, events)),
        mask=orders_with_term == 0,
    )
    result = {
        "term": list(RISK_TERMS),
        "orders_with_term": orders_with_term,
        "odds_ratio": odds_ratios,
    }
    return orders.sparkSession.createDataFrame(pa.table(result))


def _indicator_exprs(terms: dict[str, str]) -> list[str]:
    return [f"if({condition}, 1, 0) as {term}" for term, condition in terms.items()]


def _to_symmetric_matrix(upper_triangle: list[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _solve_normal_equations(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve possibly singular normal equations. Diagonal scaling keeps rare terms from being discarded as noise."""
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1))
    return (
        np.linalg.lstsq(gram / np.outer(scale, scale), rhs / scale, rcond=1e-12)[0]
        / scale
    )


def _fit_logistic_regression(
    design: np.ndarray, trials: np.ndarray, events: np.ndarray
) -> np.ndarray:
    """Fit with Newton's method. Step size is capped so coefficients stay finite when the likelihood has no maximum."""
    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T * (trials * probability * (1 - probability)) @ design
        step = _solve_normal_equations(
            hessian, design.T @ (events - trials * probability)
        )
        step_norm = np.abs(step).max()
        coefficients += step / max(step_norm, 1)
        if step_norm < 1e-12:
            break
    return coefficients
