"""Rule-based models of cancellation risk, cancellation reasons and delivery time, with evaluation against actuals.

Risk and delivery time coefficients are emitted as decimal literals, so those scores are exact.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lastleg.functions.measures import cancellation_rate
from lastleg.functions.numbers import clamp, percent, ratio
from lastleg.functions.text import map_category, quote, to_sql_literals
from lastleg.operators.totals import filter_delivered, totals


@dataclass(frozen=True)
class RiskRules:
    """Additive terms of the probability that an order is cancelled."""

    base: float
    traffic: Mapping[str, float]
    weather: Mapping[str, float]
    festival: float
    heavy_load: float
    heavy_load_from: int
    cap: float

    def risk(self) -> Column:
        """Return the cancellation risk expression. Nulls and unmapped values contribute 0."""
        terms = (
            f"{self.base}BD",
            map_category("road_traffic_density", self.traffic, otherwise="0BD"),
            map_category("weather_conditions", self.weather, otherwise="0BD"),
            f"if(festival = 'Yes', {self.festival}BD, 0BD)",
            f"if(multiple_deliveries >= {self.heavy_load_from}, {self.heavy_load}BD, 0BD)",
        )
        return expr(f"least({' + '.join(terms)}, {self.cap}BD)")


class ReasonBoost(NamedTuple):
    """Extra weight for a reason, applied to orders whose ``column`` is in ``values``."""

    reason: str
    column: str
    values: tuple[str, ...]
    amount: float


@dataclass(frozen=True)
class ReasonRules:
    """Relative weights of the cancellation reasons."""

    weights: Mapping[str, float]
    boosts: tuple[ReasonBoost, ...]

    def probabilities(self) -> dict[str, str]:
        """Map each reason to a SQL expression for its normalized weight."""
        weights = {reason: f"{weight}D" for reason, weight in self.weights.items()}
        for boost in self.boosts:
            weights[
                boost.reason
            ] += f" + if({boost.column} in ({to_sql_literals(boost.values)}), {boost.amount}D, 0)"
        total = " + ".join(weights.values())
        return {reason: f"({weight}) / ({total})" for reason, weight in weights.items()}


@dataclass(frozen=True)
class DeliveryTimeRules:
    """Additive terms of the estimated delivery time, in minutes."""

    base: float
    per_km: float
    per_other_delivery: float
    traffic: Mapping[str, float]
    weather: Mapping[str, float]
    festival: float
    shortest: float
    longest: float

    def minutes(self) -> Column:
        """Return the estimated minutes to one decimal place; null if distance, load, traffic or weather is unknown."""
        terms = (
            f"{self.base}BD",
            f"{self.per_km}BD * distance_km",
            f"{self.per_other_delivery}BD * multiple_deliveries",
            map_category("road_traffic_density", self.traffic),
            map_category("weather_conditions", self.weather),
            f"if(festival = 'Yes', {self.festival}BD, 0BD)",
        )
        bounds = Decimal(str(self.shortest)), Decimal(str(self.longest))
        return F.round(clamp(expr(" + ".join(terms)), *bounds), 1)


# Default rules. Override individual fields with dataclasses.replace.
RISK_RULES = RiskRules(
    base=0.05,
    traffic={"High": 0.05, "Jam": 0.10},
    weather={"Fog": 0.04, "Stormy": 0.09, "Sandstorms": 0.09},
    festival=0.06,
    heavy_load=0.03,
    heavy_load_from=2,
    cap=0.55,
)
REASON_RULES = ReasonRules(
    weights={
        "Customer Cancelled": 0.32,
        "Restaurant Delay": 0.22,
        "Delivery Partner Unavailable": 0.16,
        "Weather Disruption": 0.18,
        "Traffic Delay": 0.12,
    },
    boosts=(
        ReasonBoost("Traffic Delay", "road_traffic_density", ("High", "Jam"), 0.15),
        ReasonBoost(
            "Weather Disruption",
            "weather_conditions",
            ("Fog", "Stormy", "Sandstorms"),
            0.15,
        ),
    ),
)
DELIVERY_TIME_RULES = DeliveryTimeRules(
    base=18,
    per_km=1.6,
    per_other_delivery=4.5,
    traffic={"Low": 0, "Medium": 4, "High": 9, "Jam": 16},
    weather={
        "Sunny": 0,
        "Cloudy": 1,
        "Windy": 2,
        "Fog": 6,
        "Stormy": 10,
        "Sandstorms": 9,
    },
    festival=6,
    shortest=10,
    longest=90,
)


def score_cancellation_risk(
    orders: DataFrame, rules: RiskRules = RISK_RULES
) -> DataFrame:
    """Add each order's ``cancellation_risk``."""
    return orders.withColumn("cancellation_risk", rules.risk())


def estimate_delivery_time(
    orders: DataFrame, rules: DeliveryTimeRules = DELIVERY_TIME_RULES
) -> DataFrame:
    """Add each order's ``estimated_time_min``."""
    return orders.withColumn("estimated_time_min", rules.minutes())


def expected_reason_mix(
    orders: DataFrame, rules: ReasonRules = REASON_RULES
) -> DataFrame:
    """Return one row per order and reason, with the reason's probability conditional on cancellation."""
    stack_args = ", ".join(
        f"{quote(reason)}, {sql}" for reason, sql in rules.probabilities().items()
    )
    return orders.selectExpr(
        "order_id",
        f"stack({len(rules.weights)}, {stack_args}) as (cancellation_reason, probability)",
    )


def risk_calibration(orders: DataFrame, rules: RiskRules = RISK_RULES) -> DataFrame:
    """Compare observed to expected cancellations by month and risk level. A ratio over 1 means underestimated risk."""
    expected = "cancellation_risk * total_orders"
    return totals(
        score_cancellation_risk(orders, rules), "month", "cancellation_risk"
    ).select(
        "month",
        "cancellation_risk",
        "total_orders",
        "cancelled_orders",
        expr(f"{expected} as expected_cancellations"),
        cancellation_rate(),
        ratio("cancelled_orders", expected, 2).alias("observed_to_expected"),
    )


def estimate_accuracy(
    orders: DataFrame, rules: DeliveryTimeRules = DELIVERY_TIME_RULES
) -> DataFrame:
    """Compute delivery time error metrics per city, where error is actual minus estimated minutes."""
    errors = estimate_delivery_time(filter_delivered(orders), rules).selectExpr(
        "city", "cast(delivery_time_min - estimated_time_min as decimal(8,1)) as error"
    )
    city_metrics = errors.groupBy("city").agg(
        expr("count(error) as compared_orders"),
        ratio("sum(error)", "count(error)", 2).alias("mean_error_min"),
        ratio("sum(abs(error))", "count(error)", 2).alias("mean_abs_error_min"),
        percent("count_if(error > 0)", "count(error)", 2).alias("slower_pct"),
    )
    return city_metrics.filter("compared_orders > 0")
