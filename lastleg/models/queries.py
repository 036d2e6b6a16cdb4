"""Query entry points that run the scoring rules and models against a data directory."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lastleg.models import (
    fitting,
    forecast,
    imputation,
    partner_effects,
    prediction,
    rule_tree,
    rules,
    scenarios,
)
from lastleg.operators.shaping import normalize_numeric_types
from lastleg.sources.inputs import read_orders, read_table
from lastleg.sources.stored import StoredTable
from lastleg.sources.workspace import new_scratch_folder

# The prediction and forecast models are trained on orders before this date and evaluated on the rest.
HOLDOUT_START = date(2026, 6, 1)


def score_cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order's cancellation risk using the default rules."""
    scored = rules.score_cancellation_risk(read_orders(spark, data_dir))
    return normalize_numeric_types(scored.selectExpr("order_id", "cancellation_risk"))


def expected_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of each cancellation reason for each order, using the default rules."""
    return rules.expected_reason_mix(read_orders(spark, data_dir))


def estimate_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each order's delivery time using the default rules."""
    estimated = rules.estimate_delivery_time(read_orders(spark, data_dir))
    return normalize_numeric_types(
        estimated.selectExpr("order_id", "estimated_time_min")
    )


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default risk scores with actual cancellations for each month."""
    calibration = normalize_numeric_types(
        rules.risk_calibration(read_orders(spark, data_dir))
    )
    return calibration.withColumn(
        "cancellation_risk", expr("cast(cancellation_risk as decimal(3,2))")
    )


def delivery_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each city's actual delivery times exceed the default estimates."""
    return normalize_numeric_types(
        rules.estimate_accuracy(read_orders(spark, data_dir))
    )


def scenario_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's gain from lighter loads, avoided traffic jams or festival staffing under default rules."""
    return normalize_numeric_types(
        scenarios.scenario_impact(read_orders(spark, data_dir))
    )


def fill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's traffic and weather, with missing values imputed."""
    return imputation.fill_missing_categories(read_orders(spark, data_dir)).selectExpr(
        "order_id",
        "road_traffic_density",
        "weather_conditions",
        "traffic_filled",
        "weather_filled",
    )


def fill_missing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's partner age, rating and distance, with missing values imputed."""
    return imputation.fill_missing_numbers(read_orders(spark, data_dir)).selectExpr(
        "order_id",
        "delivery_person_age",
        "delivery_person_rating",
        "distance_km",
        "filled_fields",
    )


def fit_delivery_time_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the coefficient, in minutes, of each term in the delivery time rule."""
    return fitting.fit_delivery_time_rules(read_orders(spark, data_dir))


def fit_cancellation_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the cancellation odds ratio of each term in the risk rule."""
    return fitting.fit_cancellation_odds(read_orders(spark, data_dir))


def partner_adjusted_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each partner's delivery time, controlling for traffic, weather, load and distance."""
    return partner_effects.partner_adjusted_times(read_orders(spark, data_dir))


def predict_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual delivery times for the holdout orders."""
    return _backtest(
        spark,
        data_dir,
        prediction.train_delivery_time,
        prediction.predict_delivery_time,
    )


def predict_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted cancellation probability and actual outcome for the holdout orders."""
    return _backtest(
        spark, data_dir, prediction.train_cancellation, prediction.predict_cancellation
    )


def predict_cancellation_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of each cancellation reason for the cancelled holdout orders."""
    return _backtest(
        spark,
        data_dir,
        prediction.train_cancellation_reason,
        prediction.predict_cancellation_reason,
    )


def forecast_city_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual orders per city for the first four weeks of the holdout period."""
    calendar = read_table(spark, data_dir, "festival_calendar")
    return forecast.forecast_city_orders(
        read_orders(spark, data_dir), calendar, HOLDOUT_START
    )


def cancellation_rule_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all orders and return a small set of interpretable rules that segment them by cancellation risk."""
    return normalize_numeric_types(
        rule_tree.rule_report(
            spark, rule_tree.learn_rules(read_orders(spark, data_dir))
        )
    )


def _backtest(
    spark: SparkSession,
    data_dir: str,
    train: Callable[[DataFrame], DataFrame],
    predict: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    orders = read_orders(spark, data_dir)
    is_training = col("order_date") < HOLDOUT_START
    model_table = StoredTable(spark, new_scratch_folder(spark, "model"))
    model_table.replace(train(orders.filter(is_training)))
    return predict(orders.filter(~is_training), model_table.read())
