"""Predict order outcomes from features available when the order is placed.

Each ``train_`` function returns a model table that can be persisted and passed to the matching ``predict_`` function.
"""

from pyspark.sql import DataFrame

from lastleg.functions.measures import IS_CANCELLED, IS_DELIVERED
from lastleg.functions.text import quote
from lastleg.models.scorecard import fit_choice_scorecard, fit_scorecard, with_scores
from lastleg.operators.totals import filter_cancelled, filter_delivered
from lastleg.schema import CANCELLATION_REASONS

_CONDITIONS = {
    "traffic": "road_traffic_density",
    "weather": "weather_conditions",
    "festival_day": "festival",
    "load": "multiple_deliveries",
}
TIME_ATTRIBUTES = {
    **_CONDITIONS,
    "place": "city",
    "vehicle": "type_of_vehicle",
    "whole_km": "floor(distance_km)",
}
RISK_ATTRIBUTES = {**_CONDITIONS, "place": "city"}
REASON_ATTRIBUTES = {**_CONDITIONS, "order_type": "type_of_order"}


def train_delivery_time(training_orders: DataFrame) -> DataFrame:
    """Fit each attribute's additive effect in minutes, using delivered orders with a non-null delivery time."""
    timed_orders = filter_delivered(training_orders).filter(
        "delivery_time_min is not null"
    )
    return fit_scorecard(
        timed_orders, TIME_ATTRIBUTES, "delivery_time_min", "gaussian", shrinkage=10
    )


def predict_delivery_time(orders: DataFrame, model: DataFrame) -> DataFrame:
    """Return each order's predicted delivery time, along with the actual time if it was delivered."""
    return with_scores(
        orders, model, TIME_ATTRIBUTES, {"delivery_time_min": "predicted_time_min"}
    ).selectExpr(
        "order_id",
        f"double(if({IS_DELIVERED}, delivery_time_min, null)) as actual_time_min",
        "predicted_time_min",
    )


def train_cancellation(training_orders: DataFrame) -> DataFrame:
    """Fit each attribute's effect on the log odds of cancellation."""
    labelled = training_orders.selectExpr("*", f"{IS_CANCELLED} as is_cancelled")
    return fit_scorecard(
        labelled, RISK_ATTRIBUTES, "is_cancelled", "binomial", shrinkage=50
    )


def predict_cancellation(orders: DataFrame, model: DataFrame) -> DataFrame:
    """Return each order's cancellation probability and its actual outcome."""
    return with_scores(
        orders, model, RISK_ATTRIBUTES, {"is_cancelled": "log_odds"}
    ).selectExpr(
        "order_id",
        f"{IS_CANCELLED} as is_cancelled",
        "1 / (1 + exp(-log_odds)) as cancellation_probability",
    )


def train_cancellation_reason(training_orders: DataFrame) -> DataFrame:
    """Fit a multiclass model of cancellation reason, using cancelled orders that have one of the known reasons."""
    return fit_choice_scorecard(
        filter_cancelled(training_orders),
        REASON_ATTRIBUTES,
        "cancellation_reason",
        CANCELLATION_REASONS,
        shrinkage=20,
    )


def predict_cancellation_reason(orders: DataFrame, model: DataFrame) -> DataFrame:
    """Return one row per cancelled order and reason, with its probability and whether it is the recorded reason."""
    score_columns = {
        reason: f"score_{index}" for index, reason in enumerate(CANCELLATION_REASONS)
    }
    exp_scores = {reason: f"exp({column})" for reason, column in score_columns.items()}
    softmax_denominator = " + ".join(exp_scores.values())
    stack_args = ", ".join(
        f"{quote(reason)}, cancellation_reason <=> {quote(reason)}, {exp_score} / ({softmax_denominator})"
        for reason, exp_score in exp_scores.items()
    )
    return with_scores(
        filter_cancelled(orders), model, REASON_ATTRIBUTES, score_columns
    ).selectExpr(
        "order_id",
        f"stack({len(exp_scores)}, {stack_args}) as (reason, is_recorded, probability)",
    )
